-- The readings of the last good answer to each request.
WITH pages AS (
    SELECT
        page_id, location_id,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM measurement_pages
    WHERE http_status = 200 AND json_valid(body)
    QUALIFY page_id = max(page_id) OVER (PARTITION BY location_id, window_start, page_no)
),
elements AS (
    SELECT page_id, location_id, generate_subscripts(results, 1) AS place, unnest(results) AS element
    FROM pages
)
SELECT
    page_id,
    CAST(place AS INT) AS record_no,
    location_id,
    TRY_CAST(element ->> '$.sensorsId' AS BIGINT) AS sensors_id,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
        THEN TRY_CAST(text || if(length(text) = 19, 'Z', '') AS TIMESTAMPTZ)
    END AS datetime,
    element ->> '$.parameter.name' AS parameter,
    element ->> '$.parameter.units' AS units,
    nullif(TRY_CAST(element ->> '$.value' AS DOUBLE), 'NaN') AS value
FROM (SELECT *, element ->> '$.datetime.utc' AS text FROM elements)
