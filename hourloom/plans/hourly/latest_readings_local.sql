-- Every station's ten newest hours with PM2.5, with times as local text.
WITH stored AS (
    SELECT
        location_id, datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_id, datetime)))
            THEN COLUMNS(* EXCLUDE (location_id, datetime))
        END
    FROM station_hours
)
SELECT
    strftime(timezone('UTC', datetime) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS datetime,
    location_id, pm2_5_cams, temperature_2m, relative_humidity_2m, wind_speed_10m
FROM stored
WHERE pm2_5_cams IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY stored.datetime DESC) <= 10
