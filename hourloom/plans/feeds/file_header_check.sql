-- The resolved aliases and the missing columns of every feed file's header.
WITH headers AS (
    SELECT
        file_path,
        regexp_replace(split_part(ltrim(content, chr(65279)), chr(10), 1), '\r$', '') AS line,
        if(line = '', [], list_reverse(string_split(line, ','))) AS names,
        CASE
            WHEN starts_with(file_path, 'air/') THEN [
                'pm10_cams', 'pm2_5_cams', 'carbon_monoxide_cams', 'nitrogen_dioxide_cams',
                'sulphur_dioxide_cams', 'ozone_cams'
            ]
            ELSE [
                'temperature_2m', 'relative_humidity_2m', 'precipitation', 'rain',
                'wind_speed_10m', 'wind_direction_10m', 'pressure_msl',
                'boundary_layer_height'
            ]
        END AS measures
    FROM feed_files
    WHERE file_path LIKE 'air/%.csv' OR file_path LIKE 'weather/%.csv'
),
folded AS (SELECT *, [lower(name) FOR name IN names] AS low FROM headers),
resolved AS (
    SELECT
        file_path,
        CAST(len(names) AS INT) AS n_columns,
        names[coalesce(list_position(low, 'datetime'), list_position(low, 'time'))] AS datetime_column,
        names[coalesce(
            list_position(low, 'location_id'), list_position(low, 'station_id'), list_position(low, 'id')
        )] AS id_column,
        names[coalesce(list_position(low, 'lat'), list_position(low, 'latitude'))] AS lat_column,
        names[coalesce(
            list_position(low, 'lon'), list_position(low, 'longitude'), list_position(low, 'long')
        )] AS lon_column,
        [name FOR name IN measures IF NOT list_contains(low, name)] AS absent
    FROM folded
)
SELECT
    * EXCLUDE (absent),
    coalesce(
        array_to_string(list_sort(absent || if(datetime_column IS NULL, ['datetime'], [])), ','), ''
    ) AS missing_columns
FROM resolved
