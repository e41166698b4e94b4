-- The mean of each pollutant's valid, on-time readings per station and UTC hour.
SELECT
    location_id,
    to_timestamp(floor(epoch(datetime) / 3600) * 3600) AS hour_start,
    avg(value) FILTER (parameter = 'co') AS co,
    avg(value) FILTER (parameter = 'no2') AS no2,
    avg(value) FILTER (parameter = 'o3') AS o3,
    avg(value) FILTER (parameter = 'pm1') AS pm1,
    avg(value) FILTER (parameter = 'pm10') AS pm10,
    avg(value) FILTER (parameter = 'pm25') AS pm25,
    avg(value) FILTER (parameter = 'so2') AS so2,
    count(*) AS n_readings
FROM measurements
WHERE datetime BETWEEN landed_at - INTERVAL 168 HOUR AND landed_at
    AND value >= 0 AND NOT isnan(value)
    AND parameter IN ('co', 'no2', 'o3', 'pm1', 'pm10', 'pm25', 'so2')
GROUP BY ALL
