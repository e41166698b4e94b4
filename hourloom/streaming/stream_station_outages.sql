-- A station's consecutive on-time readings that are more than three hours apart.
SELECT
    location_id,
    lag(datetime) OVER station AS silent_from,
    datetime AS resumed_at,
    (epoch_us(datetime) - epoch_us(lag(datetime) OVER station)) / 3.6e9 AS silent_hours
FROM (
    SELECT DISTINCT location_id, datetime FROM measurements
    WHERE datetime BETWEEN landed_at - INTERVAL 168 HOUR AND landed_at
)
WINDOW station AS (PARTITION BY location_id ORDER BY datetime)
QUALIFY silent_hours > 3
