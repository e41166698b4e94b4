-- Each sensor's values, clipped at three standard deviations until a pass removes nothing.
WITH RECURSIVE passes AS (
    SELECT location_id, sensors_id, value, 0 AS pass
    FROM measurements
    WHERE sensors_id IS NOT NULL AND value >= 0 AND NOT isnan(value)
    UNION ALL
    SELECT location_id, sensors_id, value, pass + 1
    FROM (
        SELECT
            *,
            abs(value - avg(value) OVER sensor) > 3 * stddev_samp(value) OVER sensor + 1e-9 AS is_spike
        FROM passes
        WINDOW sensor AS (PARTITION BY location_id, sensors_id)
    )
    QUALIFY bool_or(is_spike) OVER (PARTITION BY location_id, sensors_id) AND NOT is_spike
)
SELECT
    location_id, sensors_id,
    max(count(*)) OVER (PARTITION BY location_id, sensors_id) AS n_values,
    count(*) AS n_kept,
    pass AS n_rounds,
    avg(value) AS baseline,
    min(value) AS min_kept,
    max(value) AS max_kept
FROM passes
GROUP BY location_id, sensors_id, pass
QUALIFY pass = max(pass) OVER (PARTITION BY location_id, sensors_id)
