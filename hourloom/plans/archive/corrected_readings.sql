-- The readings whose last delivery has another value than their first.
WITH deliveries AS (
    SELECT
        location_id, sensors_id, datetime, landed_at,
        max(if(isnan(value), NULL, value)) AS value
    FROM measurements
    WHERE sensors_id IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    location_id, sensors_id, datetime,
    first(value ORDER BY landed_at) AS first_value,
    last(value ORDER BY landed_at) AS last_value,
    max(landed_at) AS corrected_at
FROM deliveries
GROUP BY ALL
HAVING first_value IS DISTINCT FROM last_value
