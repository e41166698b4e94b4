-- The landed files of each feed, against the station list.
WITH files AS (
    SELECT file_path, stations.location_id
    FROM feed_files
    LEFT JOIN stations ON location_id = TRY_CAST(regexp_extract(file_path, '_(\d+)\.csv$', 1) AS BIGINT)
    WHERE ends_with(file_path, '.csv')
)
SELECT
    feed,
    count(file_path) AS n_files,
    (SELECT count(*) FROM stations) AS n_stations,
    count(DISTINCT location_id) AS n_landed,
    (SELECT count(*) FROM stations) - count(DISTINCT location_id) AS n_missing,
    count(file_path) - count(location_id) AS n_stray
FROM (VALUES ('air'), ('weather')) feeds (feed)
LEFT JOIN files ON starts_with(file_path, feed || '/')
GROUP BY feed
