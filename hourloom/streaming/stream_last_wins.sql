-- The last weather row per station and instant; times without an offset are local.
WITH weather AS (
    SELECT
        row_id, location_id, landed_at,
        CASE WHEN regexp_full_match(
                datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(datetime || if(length(datetime) = 19, '+07:00', '') AS TIMESTAMPTZ)
        END AS datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime)))
            THEN COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime))
        END
    FROM weather_hourly
)
SELECT
    location_id, datetime,
    temperature_2m, relative_humidity_2m, precipitation, rain, wind_speed_10m,
    wind_direction_10m, pressure_msl, boundary_layer_height,
    row_id
FROM weather
WHERE datetime IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY location_id, datetime)
