-- The stretches of six hours or more in which a sensor repeats one value.
WITH points AS (
    SELECT location_id, sensors_id, datetime, max(value) AS value
    FROM measurements
    WHERE sensors_id IS NOT NULL AND datetime IS NOT NULL AND value >= 0 AND NOT isnan(value)
    GROUP BY ALL
),
linked AS (
    SELECT
        *,
        value = lag(value) OVER series
            AND datetime <= lag(datetime) OVER series + INTERVAL 2 HOUR AS follows
    FROM points
    WINDOW series AS (PARTITION BY location_id, sensors_id ORDER BY datetime)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows IS NOT TRUE)
            OVER (PARTITION BY location_id, sensors_id ORDER BY datetime) AS run
    FROM linked
)
SELECT
    location_id, sensors_id, min(datetime) AS run_start, max(datetime) AS run_end,
    count(*) AS n_points, max(value) AS value
FROM numbered
GROUP BY location_id, sensors_id, run
HAVING run_end >= run_start + INTERVAL 6 HOUR
