-- The readable lines of all per-station weather files, under both naming schemes.
WITH files AS (
    SELECT
        CAST(regexp_extract(file_path, '(\d+)\.csv$', 1) AS BIGINT) AS location_id,
        regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS lines,
        list_reverse(string_split(lower(lines[1]), ',')) AS names
    FROM feed_files
    WHERE regexp_full_match(file_path, 'weather/weather_(meteo_)?\d{1,18}\.csv')
),
-- Names and fields are both reversed, so that the last of equal names is found first.
lines AS (
    SELECT
        location_id, names,
        list_reverse(list_resize(string_split(unnest(lines[2:]), ','), len(names))) AS fields
    FROM files
),
parsed AS (
    SELECT
        location_id,
        fields[coalesce(list_position(names, 'datetime'), list_position(names, 'time'))] AS text,
        CASE WHEN regexp_full_match(
                text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(text || if(length(text) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS datetime,
        TRY_CAST(fields[list_position(names, 'temperature_2m')] AS DOUBLE) AS temperature_2m,
        TRY_CAST(fields[list_position(names, 'relative_humidity_2m')] AS DOUBLE) AS relative_humidity_2m,
        TRY_CAST(fields[list_position(names, 'precipitation')] AS DOUBLE) AS precipitation,
        TRY_CAST(fields[list_position(names, 'rain')] AS DOUBLE) AS rain,
        TRY_CAST(fields[list_position(names, 'wind_speed_10m')] AS DOUBLE) AS wind_speed_10m,
        TRY_CAST(fields[list_position(names, 'wind_direction_10m')] AS DOUBLE) AS wind_direction_10m,
        TRY_CAST(fields[list_position(names, 'pressure_msl')] AS DOUBLE) AS pressure_msl,
        TRY_CAST(fields[list_position(names, 'boundary_layer_height')] AS DOUBLE) AS boundary_layer_height
    FROM lines
)
SELECT location_id, datetime, nullif(COLUMNS(* EXCLUDE (location_id, text, datetime)), 'NaN')
FROM parsed
WHERE datetime IS NOT NULL
