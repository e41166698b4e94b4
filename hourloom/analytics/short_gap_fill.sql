-- The known PM2.5 values, and interpolated ones where two of them are at most four hours apart.
WITH known AS (
    SELECT
        location_id, datetime, CAST(pm2_5_cams AS DOUBLE) AS pm2_5,
        epoch_us(datetime) AS since,
        lead(epoch_us(datetime)) OVER series AS until,
        lead(CAST(pm2_5_cams AS DOUBLE)) OVER series AS next_value
    FROM station_hours
    WHERE NOT isnan(pm2_5_cams)
    WINDOW series AS (PARTITION BY location_id ORDER BY datetime)
),
hours AS (
    SELECT *, unnest(range((since // 3600000000 + 1) * 3600000000, until, 3600000000)) AS micros
    FROM known
    WHERE until - since <= 4 * 3600000000
)
SELECT location_id, datetime, pm2_5, false AS is_filled FROM known
UNION ALL
SELECT
    location_id, to_timestamp(micros // 1000000),
    pm2_5 + (next_value - pm2_5) * (micros - since) / (until - since), true
FROM hours
