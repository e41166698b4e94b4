-- The median slope between all pairs of a series' daily medians, and the balance of their signs.
WITH levels AS (
    SELECT
        location_id, parameter, units,
        CAST(datetime + INTERVAL 7 HOUR AS DATE) AS day,
        list_sort(list(value))[(count(*) + 1) // 2] AS level
    FROM measurements
    WHERE datetime IS NOT NULL AND value >= 0 AND isfinite(value)
    GROUP BY ALL
)
SELECT
    location_id, parameter, units,
    count(DISTINCT a.day) + 1 AS n_days,
    min(a.day) AS first_day,
    max(b.day) AS last_day,
    365.25 * median((b.level - a.level) / (b.day - a.day)) AS slope_per_year,
    avg(sign(b.level - a.level)) AS kendall_tau
FROM levels a JOIN levels b USING (location_id, parameter, units)
WHERE a.day < b.day
GROUP BY location_id, parameter, units
HAVING n_days >= 10
