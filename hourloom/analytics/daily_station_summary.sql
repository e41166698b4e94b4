-- Air and weather per station and local day.
WITH stored AS (
    SELECT
        location_id, datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_id, datetime)))
            THEN COLUMNS(* EXCLUDE (location_id, datetime))
        END
    FROM station_hours
)
SELECT
    location_id,
    CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) AS local_day,
    count(*) AS n_hours,
    count(pm2_5_cams) AS pm2_5_hours,
    avg(CAST(pm2_5_cams AS DOUBLE)) AS pm2_5_mean,
    CAST(max(pm2_5_cams) AS DOUBLE) AS pm2_5_max,
    first(datetime ORDER BY pm2_5_cams DESC, datetime) FILTER (pm2_5_cams IS NOT NULL) AS peak_time,
    CAST(min(temperature_2m) AS DOUBLE) AS temperature_min,
    CAST(max(temperature_2m) AS DOUBLE) AS temperature_max,
    sum(CAST(precipitation AS DOUBLE)) AS precipitation_sum,
    avg(CAST(wind_speed_10m AS DOUBLE)) AS wind_speed_mean
FROM stored
GROUP BY ALL
