-- Each station's readings by how long after their time they arrived.
WITH delays AS (
    SELECT location_id, (epoch_us(landed_at) - epoch_us(datetime)) / 3.6e9 AS hours
    FROM measurements
    WHERE datetime IS NOT NULL
)
SELECT
    location_id,
    count(*) AS n_rows,
    count(*) FILTER (hours < 0) AS n_ahead_of_time,
    count(*) FILTER (hours BETWEEN 0 AND 24) AS n_within_day,
    count(*) FILTER (hours > 24 AND hours <= 168) AS n_within_horizon,
    count(*) FILTER (hours > 168) AS n_beyond_horizon,
    max(hours) AS longest_delay_hours
FROM delays
GROUP BY location_id
