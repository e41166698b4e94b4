-- The sites of stations that are connected by steps of at most 200 m, by following every link.
WITH RECURSIVE links AS (
    SELECT a.location_id AS here, b.location_id AS there
    FROM stations a JOIN stations b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) <= 0.2
),
reached AS (
    SELECT location_id, location_id AS origin FROM stations
    UNION
    SELECT there, origin FROM reached JOIN links ON here = location_id WHERE origin < there
),
members AS (SELECT location_id, min(origin) AS site_id FROM reached GROUP BY location_id)
SELECT
    location_id, site_id,
    count(*) OVER site AS n_stations,
    min(start_date) OVER site AS site_start,
    max(end_date) OVER site AS site_end
FROM members JOIN stations USING (location_id)
WINDOW site AS (PARTITION BY site_id)
