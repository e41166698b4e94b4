-- The columns with missing values in both feeds and in their merge.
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
a AS (SELECT * EXCLUDE (row_id, landed_at) FROM air),
w AS (SELECT * EXCLUDE (row_id, landed_at) FROM weather),
merged AS (
    SELECT * EXCLUDE (name, start_date, end_date)
    FROM a FULL JOIN w USING (location_id, datetime)
    LEFT JOIN stations USING (location_id)
    WHERE datetime IS NOT NULL
),
flags AS (
    SELECT 'air' AS dataset, COLUMNS(*) IS NULL FROM a
    UNION ALL BY NAME
    SELECT 'weather' AS dataset, COLUMNS(*) IS NULL FROM w
    UNION ALL BY NAME
    SELECT 'merged' AS dataset, COLUMNS(*) IS NULL FROM merged
)
SELECT
    dataset,
    column_name,
    count(*) FILTER (is_missing) AS n_missing,
    round_even(10000 * n_missing / count(*), 0) / 100 AS missing_pct
FROM flags UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
GROUP BY dataset, column_name
HAVING n_missing > 0
