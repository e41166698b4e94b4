-- The on-time readings per station and local day.
SELECT
    location_id,
    CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) AS local_day,
    count(*) AS n_rows,
    count(*) FILTER (value >= 0 AND NOT isnan(value)) AS n_valid,
    count(*) FILTER (value < 0) AS n_negative
FROM measurements
WHERE datetime BETWEEN landed_at - INTERVAL 168 HOUR AND landed_at
GROUP BY ALL
