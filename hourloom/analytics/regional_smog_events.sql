-- The polluted station-days that are connected in space and time, by following every link.
WITH RECURSIVE days AS (
    SELECT
        location_id,
        CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) AS local_day,
        avg(CAST(pm2_5_cams AS DOUBLE)) AS level
    FROM station_hours
    WHERE NOT isnan(pm2_5_cams)
    GROUP BY ALL
    HAVING count(*) >= 18
),
polluted AS (
    SELECT days.*, lat, lon, row_number() OVER (ORDER BY local_day, location_id) AS node
    FROM days JOIN stations USING (location_id)
    WHERE level > 55
),
links AS (
    SELECT a.node AS here, b.node AS there
    FROM polluted a JOIN polluted b USING (local_day)
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) <= 30
    UNION ALL
    SELECT a.node, b.node
    FROM polluted a JOIN polluted b USING (location_id)
    WHERE abs(a.local_day - b.local_day) = 1
),
reached AS (
    SELECT node, node AS origin FROM polluted
    UNION
    SELECT there, origin FROM reached JOIN links ON here = node WHERE origin < there
),
members AS (SELECT node, min(origin) AS event FROM reached GROUP BY node)
SELECT
    min(local_day) AS first_day,
    arg_min(location_id, node) AS first_location_id,
    max(local_day) AS last_day,
    count(DISTINCT location_id) AS n_stations,
    count(*) AS n_station_days,
    max(level) AS peak_level
FROM members JOIN polluted USING (node)
GROUP BY event
