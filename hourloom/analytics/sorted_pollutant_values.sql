-- The valid values of every station and pollutant, in order.
SELECT location_id, parameter, units, list(value ORDER BY value) AS sorted
FROM measurements
WHERE value >= 0 AND NOT isnan(value) AND parameter IS NOT NULL AND units IS NOT NULL
GROUP BY ALL
