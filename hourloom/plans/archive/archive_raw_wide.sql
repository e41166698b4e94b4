-- The uncleaned readings of the months that began in a station's life, one column per pollutant.
SELECT
    location_id, datetime,
    avg(value) FILTER (parameter = 'co') AS co,
    avg(value) FILTER (parameter = 'no2') AS no2,
    avg(value) FILTER (parameter = 'o3') AS o3,
    avg(value) FILTER (parameter = 'pm1') AS pm1,
    avg(value) FILTER (parameter = 'pm10') AS pm10,
    avg(value) FILTER (parameter = 'pm25') AS pm25,
    avg(value) FILTER (parameter = 'so2') AS so2
FROM measurements JOIN stations USING (location_id)
WHERE datetime IS NOT NULL AND NOT isnan(value)
    AND parameter IN ('co', 'no2', 'o3', 'pm1', 'pm10', 'pm25', 'so2')
    AND CAST(date_trunc('month', file_day) AS DATE) + CAST(timezone('UTC', start_date) AS TIME)
        BETWEEN timezone('UTC', start_date) AND timezone('UTC', end_date)
GROUP BY location_id, datetime
