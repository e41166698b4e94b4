-- The readable lines of all per-station air files.
WITH files AS (
    SELECT
        CAST(regexp_extract(file_path, '(\d+)\.csv$', 1) AS BIGINT) AS location_id,
        regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS lines,
        list_reverse(string_split(lower(lines[1]), ',')) AS names
    FROM feed_files
    WHERE regexp_full_match(file_path, 'air/air_quality_cams_\d{1,18}\.csv')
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
        TRY_CAST(fields[list_position(names, 'pm10_cams')] AS DOUBLE) AS pm10_cams,
        TRY_CAST(fields[list_position(names, 'pm2_5_cams')] AS DOUBLE) AS pm2_5_cams,
        TRY_CAST(fields[list_position(names, 'carbon_monoxide_cams')] AS DOUBLE) AS carbon_monoxide_cams,
        TRY_CAST(fields[list_position(names, 'nitrogen_dioxide_cams')] AS DOUBLE) AS nitrogen_dioxide_cams,
        TRY_CAST(fields[list_position(names, 'sulphur_dioxide_cams')] AS DOUBLE) AS sulphur_dioxide_cams,
        TRY_CAST(fields[list_position(names, 'ozone_cams')] AS DOUBLE) AS ozone_cams,
        TRY_CAST(fields[list_position(names, 'dust_cams')] AS DOUBLE) AS dust_cams
    FROM lines
)
SELECT datetime, nullif(COLUMNS(* EXCLUDE (location_id, text, datetime)), 'NaN'), location_id
FROM parsed
WHERE datetime IS NOT NULL
