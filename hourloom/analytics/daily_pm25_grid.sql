-- Daily PM2.5 at the grid nodes within 15 km of a station, trying every node of nearby latitudes.
WITH days AS (
    SELECT
        location_id,
        CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) AS local_day,
        avg(CAST(pm2_5_cams AS DOUBLE)) AS level
    FROM station_hours
    WHERE NOT isnan(pm2_5_cams)
    GROUP BY ALL
    HAVING count(*) >= 18
),
parallels AS (
    SELECT
        location_id, lat, lon,
        CAST(round(lat * 10) + unnest(generate_series(-2, 2)) AS INT) AS lat_index
    FROM stations SEMI JOIN days USING (location_id)
),
nodes AS (
    SELECT *, CAST(unnest(generate_series(-1800, 1799)) AS INT) AS lon_index
    FROM parallels
    WHERE abs(lat_index) <= 900
),
near AS (
    SELECT
        location_id, lat_index, lon_index,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(lat_index / 10 - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(lat_index / 10)) * pow(sin(radians(lon_index / 10 - lon) / 2), 2)
        ))) AS km
    FROM nodes
    WHERE km <= 15
)
SELECT
    local_day, lat_index, lon_index,
    count(*) AS n_stations,
    sum(level / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS pm2_5
FROM days JOIN near USING (location_id)
GROUP BY ALL
