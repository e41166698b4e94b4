-- All on-time copies of the sensors' readings, of which deduplication passes on one per key.
SELECT location_id, sensors_id, datetime, if(isnan(value), NULL, value) AS value, landed_at
FROM measurements
WHERE sensors_id IS NOT NULL AND datetime BETWEEN landed_at - INTERVAL 168 HOUR AND landed_at
