-- The unlisted station ids, with their rows in each table.
SELECT
    location_id,
    count(*) FILTER (source = 'air') AS n_air_rows,
    count(*) FILTER (source = 'weather') AS n_weather_rows,
    count(*) FILTER (source = 'sensors') AS n_measurements
FROM (
    SELECT 'air' AS source, location_id FROM air_hourly
    UNION ALL
    SELECT 'weather', location_id FROM weather_hourly
    UNION ALL
    SELECT 'sensors', location_id FROM measurements
)
WHERE location_id NOT IN (SELECT location_id FROM stations)
GROUP BY location_id
