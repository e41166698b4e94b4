-- Per station and pair of sizes, the times at which the finer particles weigh more.
WITH means AS (
    SELECT location_id, datetime, parameter, avg(value) AS value
    FROM measurements
    WHERE value >= 0 AND NOT isnan(value)
    GROUP BY ALL
)
SELECT
    location_id,
    fine.parameter AS finer,
    coarse.parameter AS coarser,
    count(*) AS n_times,
    count(*) FILTER (round(fine.value - coarse.value, 6) > 2) AS n_conflicts,
    max(fine.value - coarse.value) AS greatest_excess
FROM means fine JOIN means coarse USING (location_id, datetime)
WHERE (fine.parameter, coarse.parameter) IN (('pm1', 'pm25'), ('pm1', 'pm10'), ('pm25', 'pm10'))
GROUP BY ALL
