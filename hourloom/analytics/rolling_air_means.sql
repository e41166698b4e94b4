-- The trailing 24-hour PM2.5 mean and 8-hour ozone mean of every stored hour.
WITH stored AS (
    SELECT
        location_id, datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_id, datetime)))
            THEN COLUMNS(* EXCLUDE (location_id, datetime))
        END
    FROM station_hours
)
SELECT
    location_id, datetime,
    count(pm2_5_cams) OVER day AS pm2_5_n,
    CASE WHEN pm2_5_n >= 18 THEN avg(CAST(pm2_5_cams AS DOUBLE)) OVER day END AS pm2_5_24h,
    count(ozone_cams) OVER shift AS ozone_n,
    CASE WHEN ozone_n >= 6 THEN avg(CAST(ozone_cams AS DOUBLE)) OVER shift END AS ozone_8h
FROM stored
WINDOW
    day AS (PARTITION BY location_id ORDER BY epoch_us(datetime) RANGE 86399999999 PRECEDING),
    shift AS (PARTITION BY location_id ORDER BY epoch_us(datetime) RANGE 28799999999 PRECEDING)
