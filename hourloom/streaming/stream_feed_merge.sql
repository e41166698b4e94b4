-- The outer merge of the feeds' on-time rows.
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
a AS (SELECT * FROM air WHERE datetime BETWEEN landed_at - INTERVAL 168 HOUR AND landed_at),
w AS (SELECT * FROM weather WHERE datetime BETWEEN landed_at - INTERVAL 168 HOUR AND landed_at)
SELECT
    location_id, datetime, a.row_id AS air_row_id, w.row_id AS weather_row_id,
    pm10_cams, pm2_5_cams, carbon_monoxide_cams, nitrogen_dioxide_cams,
    sulphur_dioxide_cams, ozone_cams, temperature_2m, relative_humidity_2m,
    precipitation, rain, wind_speed_10m, wind_direction_10m, pressure_msl,
    boundary_layer_height
FROM a FULL JOIN w USING (location_id, datetime)
