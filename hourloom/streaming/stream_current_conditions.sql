-- The newest valid reading per station and parameter.
SELECT location_id, parameter, datetime, landed_at, value
FROM measurements
WHERE parameter IS NOT NULL AND datetime <= landed_at AND value >= 0 AND NOT isnan(value)
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter ORDER BY datetime DESC, landed_at DESC, value DESC
) = 1
