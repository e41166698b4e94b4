-- Directory entries counted by outcome, with the earliest start of the valid ones.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM location_pages
),
elements AS (
    SELECT page_id, fetched_at, unnest(results) AS element, generate_subscripts(results, 1) AS place
    FROM pages
),
entries AS (
    SELECT
        page_id, place, fetched_at,
        TRY_CAST(element ->> '$.id' AS BIGINT) AS location_id,
        element ->> '$.name' AS name,
        TRY_CAST(element ->> '$.coordinates.latitude' AS DOUBLE) AS lat,
        TRY_CAST(element ->> '$.coordinates.longitude' AS DOUBLE) AS lon,
        element ->> '$.datetimeFirst.utc' AS since,
        element ->> '$.datetimeLast.utc' AS until,
        CASE WHEN regexp_full_match(
                since, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(since || if(length(since) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS first_time,
        CASE WHEN regexp_full_match(
                until, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(until || if(length(until) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS last_time
    FROM elements
),
judged AS (
    SELECT
        *,
        CASE
            WHEN location_id IS NULL THEN 'no_id'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
            WHEN first_time IS NULL THEN 'no_first_time'
            ELSE 'valid'
        END AS outcome
    FROM entries
)
SELECT
    outcome,
    count(*) AS n_entries,
    count(DISTINCT location_id) AS n_ids,
    CASE WHEN outcome = 'valid'
        THEN least(min(first_time), TIMESTAMPTZ '2025-01-15 00:00:00Z')
    END AS earliest_start,
    strftime(timezone('UTC', earliest_start), '%Y-%m') AS scan_from
FROM judged
GROUP BY outcome
