-- Each reading's last usable value from the archive and from the service, side by side.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM measurement_pages
    WHERE http_status = 200
),
elements AS (
    SELECT page_id, location_id, generate_subscripts(results, 1) AS place, unnest(results) AS element
    FROM pages
),
served AS (
    SELECT
        page_id, place, location_id,
        TRY_CAST(element ->> '$.sensorsId' AS BIGINT) AS sensors_id,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(text || if(length(text) = 19, 'Z', '') AS TIMESTAMPTZ)
        END AS datetime,
        element ->> '$.parameter.name' AS parameter,
        element ->> '$.parameter.units' AS units,
        TRY_CAST(element ->> '$.value' AS DOUBLE) AS value
    FROM (SELECT *, element ->> '$.datetime.utc' AS text FROM elements)
),
archive AS (
    SELECT
        location_id, sensors_id, parameter, units, datetime, count(*) AS n_archive,
        last(value ORDER BY landed_at, file_day, value) AS archive_value
    FROM measurements
    WHERE value >= 0 AND NOT isnan(value)
    GROUP BY ALL
),
service AS (
    SELECT
        location_id, sensors_id, parameter, units, datetime, count(*) AS n_service,
        last(value ORDER BY page_id, place) AS service_value
    FROM served
    WHERE value >= 0 AND NOT isnan(value)
    GROUP BY ALL
)
SELECT
    location_id, sensors_id, parameter, units, datetime,
    coalesce(archive_value, service_value) AS value, archive_value, service_value,
    CASE
        WHEN n_service IS NULL THEN 'archive_only'
        WHEN n_archive IS NULL THEN 'service_only'
        WHEN archive_value = service_value THEN 'agree'
        ELSE 'differ'
    END AS status,
    coalesce(n_archive, 0) + coalesce(n_service, 0) AS n_deliveries
FROM archive FULL JOIN service USING (location_id, sensors_id, parameter, units, datetime)
WHERE sensors_id IS NOT NULL AND parameter IS NOT NULL AND units IS NOT NULL AND datetime IS NOT NULL
