-- The hours of each station's last accepted air payload with dust, on its days since 2022.
WITH air_payloads AS (
    SELECT *, CAST(ceil((time_end - time_start) / nullif(interval_s, 0)) AS BIGINT) AS n_times
    FROM history_payloads
    WHERE feed = 'air' AND interval_s > 0 AND time_end > time_start
        AND n_times <= list_min([coalesce(len(list), 0) FOR list IN [
            hourly.pm10, hourly.pm2_5, hourly.carbon_monoxide, hourly.nitrogen_dioxide,
            hourly.sulphur_dioxide, hourly.ozone, hourly.dust
        ]])
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY payload_id DESC) = 1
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
        nullif(unnest(hourly.ozone[:n_times]), 'NaN') AS ozone_cams,
        nullif(unnest(hourly.dust[:n_times]), 'NaN') AS dust_cams
    FROM air_payloads
),
ranges AS (
    SELECT
        location_id,
        greatest(timezone('UTC', start_date), TIMESTAMP '2022-01-01') AS since,
        timezone('UTC', end_date) AS until
    FROM stations
)
SELECT air.* FROM air JOIN ranges USING (location_id)
WHERE since <= until
    AND CAST(timezone('UTC', datetime) AS DATE) BETWEEN CAST(since AS DATE) AND CAST(until AS DATE)
