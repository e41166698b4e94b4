-- The unbroken stretches of at least six rows with PM2.5 above 55.
WITH marked AS (
    SELECT
        location_id, datetime, CAST(pm2_5_cams AS DOUBLE) AS value,
        coalesce(pm2_5_cams > 55 AND NOT isnan(pm2_5_cams), false) AS is_high
    FROM station_hours
),
linked AS (
    SELECT
        *,
        lag(is_high) OVER series AND datetime <= lag(datetime) OVER series + INTERVAL 1 HOUR AS follows
    FROM marked
    WINDOW series AS (PARTITION BY location_id ORDER BY datetime)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY location_id ORDER BY datetime) AS episode
    FROM linked
    WHERE is_high
)
SELECT
    location_id,
    min(datetime) AS episode_start,
    max(datetime) AS episode_end,
    count(*) AS n_hours,
    avg(value) AS pm2_5_mean,
    max(value) AS pm2_5_peak,
    first(datetime ORDER BY value DESC, datetime) AS peak_time
FROM numbered
GROUP BY location_id, episode
HAVING count(*) >= 6
