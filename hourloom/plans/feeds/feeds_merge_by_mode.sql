-- The inner, left and right merges of the feeds, each as a join of its own.
WITH air AS (
    SELECT
        row_id, location_id, landed_at,
        CASE WHEN regexp_full_match(
                datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(datetime || if(length(datetime) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime)))
            THEN COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime))
        END
    FROM air_hourly
),
weather AS (
    SELECT
        row_id, location_id, landed_at,
        CASE WHEN regexp_full_match(
                datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(datetime || if(length(datetime) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime)))
            THEN COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime))
        END
    FROM weather_hourly
),
a AS (SELECT * FROM air WHERE datetime IS NOT NULL),
w AS (SELECT * EXCLUDE (row_id, landed_at) FROM weather WHERE datetime IS NOT NULL),
merges AS (
    SELECT 'inner' AS merge_mode, * FROM a JOIN w USING (location_id, datetime)
    UNION ALL BY NAME
    SELECT 'left' AS merge_mode, * FROM a LEFT JOIN w USING (location_id, datetime)
    UNION ALL BY NAME
    SELECT 'right' AS merge_mode, * FROM a RIGHT JOIN w USING (location_id, datetime)
)
SELECT
    merge_mode, location_id, datetime, row_id, landed_at,
    pm10_cams, pm2_5_cams, carbon_monoxide_cams, nitrogen_dioxide_cams,
    sulphur_dioxide_cams, ozone_cams, temperature_2m, relative_humidity_2m,
    precipitation, rain, wind_speed_10m, wind_direction_10m, pressure_msl,
    boundary_layer_height
FROM merges
