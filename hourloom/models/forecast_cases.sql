-- The stored hours that get a forecast, with the value that was stored 24 hours later.
SELECT now.location_id, now.datetime, CAST(later.pm2_5_cams AS DOUBLE) AS actual
FROM station_hours now
LEFT JOIN station_hours later ON later.location_id = now.location_id
    AND later.datetime = now.datetime + INTERVAL 24 HOUR AND NOT isnan(later.pm2_5_cams)
WHERE NOT isnan(now.pm2_5_cams) AND now.datetime >= '2025-01-05 00:00:00+07'
ORDER BY ALL
