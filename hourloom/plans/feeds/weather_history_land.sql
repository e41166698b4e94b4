-- The hours of each listed station's first accepted weather payload, within the landed days.
WITH weather_payloads AS (
    SELECT *, CAST(ceil((time_end - time_start) / nullif(interval_s, 0)) AS BIGINT) AS n_times
    FROM history_payloads
    WHERE feed = 'weather' AND interval_s > 0 AND time_end > time_start
        AND n_times <= list_min([coalesce(len(list), 0) FOR list IN [
            hourly.temperature_2m, hourly.relative_humidity_2m, hourly.precipitation,
            hourly.rain, hourly.wind_speed_10m, hourly.wind_direction_10m,
            hourly.pressure_msl, hourly.boundary_layer_height
        ]])
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY payload_id) = 1
),
weather AS (
    SELECT
        location_id,
        to_timestamp(unnest(range(time_start, time_end, interval_s))) AS datetime,
        nullif(unnest(hourly.temperature_2m[:n_times]), 'NaN') AS temperature_2m,
        nullif(unnest(hourly.relative_humidity_2m[:n_times]), 'NaN') AS relative_humidity_2m,
        nullif(unnest(hourly.precipitation[:n_times]), 'NaN') AS precipitation,
        nullif(unnest(hourly.rain[:n_times]), 'NaN') AS rain,
        nullif(unnest(hourly.wind_speed_10m[:n_times]), 'NaN') AS wind_speed_10m,
        nullif(unnest(hourly.wind_direction_10m[:n_times]), 'NaN') AS wind_direction_10m,
        nullif(unnest(hourly.pressure_msl[:n_times]), 'NaN') AS pressure_msl,
        nullif(unnest(hourly.boundary_layer_height[:n_times]), 'NaN') AS boundary_layer_height
    FROM weather_payloads
)
SELECT * FROM weather SEMI JOIN stations USING (location_id)
WHERE CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) BETWEEN '2022-08-02' AND '2025-10-19'
