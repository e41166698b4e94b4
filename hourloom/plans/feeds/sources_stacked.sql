-- The stored table and both feeds, matched by column name.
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
stored AS (
    SELECT
        location_id, datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_id, datetime)))
            THEN COLUMNS(* EXCLUDE (location_id, datetime))
        END
    FROM station_hours
)
SELECT * EXCLUDE (row_id, landed_at)
FROM (
    SELECT 'stored' AS source, * FROM stored
    UNION ALL BY NAME
    SELECT 'air' AS source, * FROM air
    UNION ALL BY NAME
    SELECT 'weather' AS source, * FROM weather
)
