-- The stations whose last directory entry is in the city's box and has reported since 2023.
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
newest AS (
    SELECT * FROM entries
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY page_id DESC, place DESC) = 1
)
SELECT location_id, name, lat, lon, first_time, last_time
FROM newest
WHERE lon BETWEEN 105.7 AND 106.0 AND lat BETWEEN 20.9 AND 21.2
    AND last_time >= TIMESTAMPTZ '2023-01-01 00:00:00Z'
