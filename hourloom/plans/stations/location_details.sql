-- The first station of every directory answer.
WITH pages AS (
    SELECT page_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM location_pages
)
SELECT
    page_id,
    CAST(len(results) AS INT) AS n_results,
    TRY_CAST(results[1] ->> '$.id' AS BIGINT) AS location_id,
    results[1] ->> '$.name' AS name,
    results[1] ->> '$.country.name' AS country_name,
    CAST(results[1] AS VARCHAR) AS entry_json
FROM pages
WHERE len(results) > 0
