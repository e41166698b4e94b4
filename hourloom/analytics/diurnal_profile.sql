-- The mean and median PM2.5 per station, kind of day and local hour.
SELECT
    location_id,
    isodow(timezone('UTC', datetime) + INTERVAL 7 HOUR) >= 6 AS is_weekend,
    CAST(hour(timezone('UTC', datetime) + INTERVAL 7 HOUR) AS INT) AS local_hour,
    count(*) AS n_hours,
    avg(CAST(pm2_5_cams AS DOUBLE)) AS pm2_5_mean,
    median(CAST(pm2_5_cams AS DOUBLE)) AS pm2_5_median
FROM station_hours
WHERE NOT isnan(pm2_5_cams)
GROUP BY ALL
