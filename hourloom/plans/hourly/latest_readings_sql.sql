-- The ten newest hours with PM2.5 of the first station that has any.
WITH stored AS (
    SELECT
        location_id, datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_id, datetime)))
            THEN COLUMNS(* EXCLUDE (location_id, datetime))
        END
    FROM station_hours
)
SELECT datetime, location_id, pm2_5_cams, temperature_2m, relative_humidity_2m, wind_speed_10m
FROM stored
WHERE pm2_5_cams IS NOT NULL
    AND location_id = (SELECT min(location_id) FROM stored WHERE pm2_5_cams IS NOT NULL)
ORDER BY datetime DESC
LIMIT 10
