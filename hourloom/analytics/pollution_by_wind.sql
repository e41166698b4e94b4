-- Each station's PM2.5 by wind sector.
WITH winds AS (
    SELECT
        location_id,
        CAST(pm2_5_cams AS DOUBLE) AS pm2_5,
        CAST(wind_speed_10m AS DOUBLE) AS speed,
        CAST(floor((CAST(wind_direction_10m AS DOUBLE) + 22.5) / 45) AS BIGINT) AS eighths
    FROM station_hours
    WHERE NOT isnan(pm2_5_cams) AND NOT isnan(wind_speed_10m) AND NOT isnan(wind_direction_10m)
)
SELECT
    location_id,
    if(speed < 2, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][(eighths % 8 + 8) % 8 + 1]) AS sector,
    count(*) AS n_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS hour_share,
    avg(pm2_5) AS pm2_5_mean,
    avg(speed) AS wind_speed_mean
FROM winds
GROUP BY location_id, sector
