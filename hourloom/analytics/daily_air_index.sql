-- The air quality index, health band and daily rank of every station-day.
WITH days AS (
    SELECT
        location_id,
        CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) AS local_day,
        avg(CAST(pm2_5_cams AS DOUBLE)) AS level
    FROM station_hours
    WHERE NOT isnan(pm2_5_cams)
    GROUP BY ALL
    HAVING count(*) >= 18
)
SELECT
    location_id, local_day, level AS pm2_5_mean,
    CASE
        WHEN level <= 0 THEN 0
        WHEN level <= 9 THEN level / 9 * 50
        WHEN level <= 35.4 THEN 50 + (level - 9) / 26.4 * 50
        WHEN level <= 55.4 THEN 100 + (level - 35.4) / 20 * 50
        WHEN level <= 125.4 THEN 150 + (level - 55.4) / 70 * 50
        WHEN level <= 225.4 THEN 200 + (level - 125.4)
        WHEN level <= 325.4 THEN 300 + (level - 225.4) * 2
        ELSE 500
    END AS air_index,
    CAST(1 + len([edge FOR edge IN [9, 35.4, 55.4, 125.4, 225.4] IF level > edge]) AS INT) AS band,
    rank() OVER (PARTITION BY local_day ORDER BY level DESC) AS day_rank
FROM days
