-- The keys that are repeated in a feed or already stored.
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
w AS (SELECT * FROM weather WHERE datetime IS NOT NULL),
counts AS (
    SELECT
        location_id, datetime,
        count(DISTINCT a.row_id) AS n_air, count(DISTINCT w.row_id) AS n_weather
    FROM a FULL JOIN w USING (location_id, datetime)
    GROUP BY location_id, datetime
)
SELECT counts.*, h.location_id IS NOT NULL AS is_stored
FROM counts LEFT JOIN station_hours h USING (location_id, datetime)
WHERE n_air > 1 OR n_weather > 1 OR is_stored
