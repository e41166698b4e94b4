-- The merged feeds without any key that is repeated, with measures narrowed to float.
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
a AS (SELECT * EXCLUDE (row_id, landed_at) FROM air WHERE datetime IS NOT NULL),
w AS (SELECT * EXCLUDE (row_id, landed_at) FROM weather WHERE datetime IS NOT NULL),
history AS (
    SELECT location_id, datetime, CAST(COLUMNS(* EXCLUDE (location_id, datetime)) AS FLOAT)
    FROM (SELECT * FROM w FULL JOIN a USING (location_id, datetime))
    QUALIFY count(*) OVER (PARTITION BY location_id, datetime) = 1
)
SELECT history.*, lat, lon FROM history LEFT JOIN stations USING (location_id)
