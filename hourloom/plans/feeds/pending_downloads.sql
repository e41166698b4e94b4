-- Each station and feed without a file of exactly the expected name.
WITH expected AS (
    SELECT location_id, 'air' AS feed, 'air/air_quality_cams_' || location_id || '.csv' AS expected_path, lat, lon
    FROM stations
    UNION ALL
    SELECT location_id, 'weather', 'weather/weather_meteo_' || location_id || '.csv', lat, lon
    FROM stations
)
SELECT * FROM expected WHERE expected_path NOT IN (SELECT file_path FROM feed_files)
