-- The hours of each listed station's first accepted air payload, within the landed days.
WITH air_payloads AS (
    SELECT *, CAST(ceil((time_end - time_start) / nullif(interval_s, 0)) AS BIGINT) AS n_times
    FROM history_payloads
    WHERE feed = 'air' AND interval_s > 0 AND time_end > time_start
        AND n_times <= list_min([coalesce(len(list), 0) FOR list IN [
            hourly.pm10, hourly.pm2_5, hourly.carbon_monoxide, hourly.nitrogen_dioxide,
            hourly.sulphur_dioxide, hourly.ozone
        ]])
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY payload_id) = 1
),
air AS (
    SELECT
        location_id,
        to_timestamp(unnest(range(time_start, time_end, interval_s))) AS datetime,
        nullif(unnest(hourly.pm10[:n_times]), 'NaN') AS pm10_cams,
        nullif(unnest(hourly.pm2_5[:n_times]), 'NaN') AS pm2_5_cams,
        nullif(unnest(hourly.carbon_monoxide[:n_times]), 'NaN') AS carbon_monoxide_cams,
        nullif(unnest(hourly.nitrogen_dioxide[:n_times]), 'NaN') AS nitrogen_dioxide_cams,
        nullif(unnest(hourly.sulphur_dioxide[:n_times]), 'NaN') AS sulphur_dioxide_cams,
        nullif(unnest(hourly.ozone[:n_times]), 'NaN') AS ozone_cams
    FROM air_payloads
)
SELECT * FROM air SEMI JOIN stations USING (location_id)
WHERE CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) BETWEEN '2022-08-02' AND '2025-10-19'
