-- Each station's mean PM2.5 for the 24 local hours of the day, if it has them all.
SELECT location_id, list(mean ORDER BY hour) AS means
FROM (
    SELECT
        location_id, hour(timezone('UTC', datetime) + INTERVAL 7 HOUR) AS hour,
        avg(pm2_5_cams) AS mean
    FROM station_hours WHERE NOT isnan(pm2_5_cams) GROUP BY ALL
)
GROUP BY location_id HAVING count(*) = 24 ORDER BY location_id
