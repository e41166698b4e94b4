-- Size, repeated keys, stations and time range of both feeds and of their merge.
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
keys AS (
    SELECT 'air' AS dataset, location_id, datetime FROM air
    UNION ALL
    SELECT 'weather', location_id, datetime FROM weather
    UNION ALL
    SELECT 'merged', location_id, datetime FROM a FULL JOIN w USING (location_id, datetime)
)
SELECT
    dataset,
    count(location_id) AS n_rows,
    count(DISTINCT location_id) AS n_stations,
    n_rows - count(DISTINCT (location_id, datetime)) FILTER (location_id IS NOT NULL) AS n_duplicates,
    n_rows - count(datetime) AS n_bad_times,
    min(datetime) AS first_time,
    max(datetime) AS last_time
FROM (VALUES ('air'), ('weather'), ('merged')) datasets (dataset)
LEFT JOIN keys USING (dataset)
GROUP BY dataset
