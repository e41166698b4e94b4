-- Valid readings per station and local month, per station, per month and overall.
WITH readings AS (
    SELECT *, strftime(timezone('UTC', datetime) + INTERVAL 7 HOUR, '%Y-%m') AS local_month
    FROM measurements
    WHERE datetime IS NOT NULL AND parameter IS NOT NULL AND units IS NOT NULL
        AND value >= 0 AND NOT isnan(value)
)
SELECT
    CASE
        WHEN location_id IS NULL THEN if(local_month IS NULL, 'all', 'month')
        ELSE if(local_month IS NULL, 'station', 'station_month')
    END AS level,
    parameter, units, location_id, local_month,
    count(*) AS n_readings,
    count(DISTINCT location_id) AS n_stations,
    avg(value) AS mean_value,
    max(value) AS max_value
FROM readings
GROUP BY parameter, units, CUBE (location_id, local_month)
