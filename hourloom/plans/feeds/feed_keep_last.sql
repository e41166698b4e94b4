-- The last air row per station and instant; times without an offset are local.
WITH air AS (
    SELECT
        row_id, location_id, landed_at,
        CASE WHEN regexp_full_match(
                datetime, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(datetime || if(length(datetime) = 19, '+07:00', '') AS TIMESTAMPTZ)
        END AS datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime)))
            THEN COLUMNS(* EXCLUDE (row_id, location_id, landed_at, datetime))
        END
    FROM air_hourly
)
SELECT location_id, datetime, COLUMNS('_cams$'), row_id, count(*) OVER same_key AS n_versions
FROM air
WHERE datetime IS NOT NULL
WINDOW same_key AS (PARTITION BY location_id, datetime)
QUALIFY row_id = max(row_id) OVER same_key
