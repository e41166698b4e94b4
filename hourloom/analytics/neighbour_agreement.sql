-- Each station's hourly PM2.5 against its three nearest neighbours, found by trying them all.
WITH series AS (
    SELECT location_id, to_timestamp(floor(epoch(datetime) / 3600) * 3600) AS hour, avg(value) AS observed
    FROM measurements
    WHERE parameter = 'pm25' AND datetime IS NOT NULL AND value >= 0 AND NOT isnan(value)
    GROUP BY ALL
),
places AS (SELECT * FROM stations SEMI JOIN series USING (location_id)),
distances AS (
    SELECT
        a.location_id, b.location_id AS neighbour_id,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) AS distance_km
    FROM places a JOIN places b ON a.location_id <> b.location_id
),
neighbours AS (
    SELECT
        location_id, neighbour_id,
        CAST(row_number() OVER (PARTITION BY location_id ORDER BY distance_km, neighbour_id) AS INT)
            AS neighbour_rank,
        distance_km
    FROM distances
    WHERE distance_km <= 30
    QUALIFY neighbour_rank <= 3
)
SELECT
    n.*,
    count(theirs.observed) AS n_hours,
    avg(own.observed) FILTER (theirs.observed IS NOT NULL) AS mean_own,
    avg(theirs.observed) AS mean_neighbour,
    avg(abs(own.observed - theirs.observed)) AS mae
FROM neighbours n
JOIN series own ON own.location_id = n.location_id
LEFT JOIN series theirs ON theirs.location_id = n.neighbour_id AND theirs.hour = own.hour
GROUP BY ALL
