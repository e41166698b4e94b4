-- The station list overlaid with a new crawl, and what changed.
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
crawled AS (
    SELECT
        location_id, coalesce(name, 'Unknown') AS name, first_time AS start_date,
        coalesce(last_time, fetched_at) AS end_date, lat, lon
    FROM entries
    WHERE location_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND first_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY page_id DESC, place DESC) = 1
)
SELECT
    c.*,
    CASE
        WHEN s.location_id IS NULL THEN 'added'
        WHEN c.name = s.name AND c.start_date = s.start_date AND c.end_date = s.end_date
            AND c.lat = s.lat AND c.lon = s.lon THEN 'unchanged'
        ELSE 'changed'
    END AS status
FROM crawled c LEFT JOIN stations s ON s.location_id = c.location_id
UNION ALL
SELECT *, 'not_seen' FROM stations ANTI JOIN crawled USING (location_id)
