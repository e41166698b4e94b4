-- The payloads that cannot be turned into hours, with the first reason that applies.
WITH payloads AS (
    SELECT 'history' AS source, * FROM history_payloads
    UNION ALL BY NAME
    SELECT 'recent' AS source, * FROM recent_payloads
),
measured AS (
    SELECT
        source, payload_id, location_id, feed,
        CASE WHEN interval_s > 0 AND time_end > time_start
            THEN CAST(ceil((time_end - time_start) / interval_s) AS BIGINT)
        END AS n_times,
        list_min([coalesce(len(list), -1) FOR list IN CASE feed
            WHEN 'air' THEN [
                hourly.pm10, hourly.pm2_5, hourly.carbon_monoxide, hourly.nitrogen_dioxide,
                hourly.sulphur_dioxide, hourly.ozone
            ]
            ELSE [
                hourly.temperature_2m, hourly.relative_humidity_2m, hourly.precipitation,
                hourly.rain, hourly.wind_speed_10m, hourly.wind_direction_10m,
                hourly.pressure_msl, hourly.boundary_layer_height
            ]
        END]) AS shortest
    FROM payloads
)
SELECT
    source, payload_id, location_id, feed,
    CASE
        WHEN feed NOT IN ('air', 'weather') THEN 'unknown_feed'
        WHEN n_times IS NULL THEN 'no_timeline'
        WHEN shortest = -1 THEN 'missing_list'
        WHEN shortest < n_times THEN 'short_list'
    END AS reason,
    n_times
FROM measured
WHERE reason IS NOT NULL
