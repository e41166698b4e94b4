-- How far past hours moved between the first and the last run that gave them a value.
WITH air_payloads AS (
    SELECT *, CAST(ceil((time_end - time_start) / nullif(interval_s, 0)) AS BIGINT) AS n_times
    FROM recent_payloads
    WHERE feed = 'air' AND interval_s > 0 AND time_end > time_start
        AND n_times <= list_min([coalesce(len(list), 0) FOR list IN [
            hourly.pm10, hourly.pm2_5, hourly.carbon_monoxide, hourly.nitrogen_dioxide,
            hourly.sulphur_dioxide, hourly.ozone
        ]])
    QUALIFY row_number() OVER (PARTITION BY run_at, location_id ORDER BY payload_id DESC) = 1
),
air AS (
    SELECT
        run_at, location_id,
        to_timestamp(unnest(range(time_start, time_end, interval_s))) AS datetime,
        nullif(unnest(hourly.pm10[:n_times]), 'NaN') AS pm10_cams,
        nullif(unnest(hourly.pm2_5[:n_times]), 'NaN') AS pm2_5_cams,
        nullif(unnest(hourly.carbon_monoxide[:n_times]), 'NaN') AS carbon_monoxide_cams,
        nullif(unnest(hourly.nitrogen_dioxide[:n_times]), 'NaN') AS nitrogen_dioxide_cams,
        nullif(unnest(hourly.sulphur_dioxide[:n_times]), 'NaN') AS sulphur_dioxide_cams,
        nullif(unnest(hourly.ozone[:n_times]), 'NaN') AS ozone_cams
    FROM air_payloads
),
weather_payloads AS (
    SELECT *, CAST(ceil((time_end - time_start) / nullif(interval_s, 0)) AS BIGINT) AS n_times
    FROM recent_payloads
    WHERE feed = 'weather' AND interval_s > 0 AND time_end > time_start
        AND n_times <= list_min([coalesce(len(list), 0) FOR list IN [
            hourly.temperature_2m, hourly.relative_humidity_2m, hourly.precipitation,
            hourly.rain, hourly.wind_speed_10m, hourly.wind_direction_10m,
            hourly.pressure_msl, hourly.boundary_layer_height
        ]])
    QUALIFY row_number() OVER (PARTITION BY run_at, location_id ORDER BY payload_id DESC) = 1
),
weather AS (
    SELECT
        run_at, location_id,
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
),
cells AS (
    SELECT *
    FROM (SELECT * FROM air UNION ALL BY NAME SELECT * FROM weather)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (run_at, location_id, datetime))))
    WHERE datetime <= run_at
),
changes AS (
    SELECT
        location_id, replace(name, '_cams', '') AS variable,
        CAST(arg_max(value, run_at) AS DOUBLE) - CAST(arg_min(value, run_at) AS DOUBLE) AS change
    FROM cells
    GROUP BY location_id, name, datetime
    HAVING count(*) >= 2
)
SELECT
    location_id, variable,
    count(*) AS n_hours,
    count(*) FILTER (change <> 0) AS n_revised,
    avg(abs(change)) AS mean_abs_change,
    max(abs(change)) AS max_abs_change
FROM changes
GROUP BY location_id, variable
