-- The hourly mean of each pollutant in µg/m³, with ppm converted at 25 °C and 1 atm.
WITH converted AS (
    SELECT
        location_id, parameter,
        to_timestamp(floor(epoch(datetime) / 3600) * 3600) AS datetime,
        CASE units WHEN 'µg/m³' THEN value WHEN 'ppm' THEN value * 1000 * grams / 24.45 END AS value
    FROM measurements
    LEFT JOIN (
        VALUES ('co', 28.01), ('no2', 46.01), ('o3', 48.00), ('so2', 64.07)
    ) moles (parameter, grams) USING (parameter)
    WHERE parameter IN ('co', 'no2', 'o3', 'pm1', 'pm10', 'pm25', 'so2')
)
SELECT
    location_id, datetime,
    avg(value) FILTER (parameter = 'co') AS co,
    avg(value) FILTER (parameter = 'no2') AS no2,
    avg(value) FILTER (parameter = 'o3') AS o3,
    avg(value) FILTER (parameter = 'pm1') AS pm1,
    avg(value) FILTER (parameter = 'pm10') AS pm10,
    avg(value) FILTER (parameter = 'pm25') AS pm25,
    avg(value) FILTER (parameter = 'so2') AS so2
FROM converted
WHERE datetime IS NOT NULL AND value >= 0 AND NOT isnan(value)
GROUP BY location_id, datetime
