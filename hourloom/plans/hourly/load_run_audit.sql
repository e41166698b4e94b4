-- The hours of every run and listed station, split into forecast, stored and inserted.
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
fates AS (
    SELECT
        run_at, location_id,
        air.datetime IS NOT NULL AS in_air,
        weather.datetime IS NOT NULL AS in_weather,
        CASE
            WHEN datetime > run_at THEN 'forecast'
            WHEN h.location_id IS NOT NULL THEN 'stored'
            WHEN run_at > min(run_at) FILTER (datetime <= run_at)
                OVER (PARTITION BY location_id, datetime) THEN 'stored'
            ELSE 'inserted'
        END AS fate
    FROM air FULL JOIN weather USING (run_at, location_id, datetime)
    LEFT JOIN station_hours h USING (location_id, datetime)
),
runs AS (SELECT DISTINCT run_at, location_id FROM recent_payloads SEMI JOIN stations USING (location_id))
SELECT
    run_at, location_id,
    coalesce(CAST(bool_or(in_air) AS INT) + CAST(bool_or(in_weather) AS INT), 0) AS n_feeds,
    count(fate) AS n_fetched,
    count(*) FILTER (fate = 'forecast') AS n_forecast,
    count(*) FILTER (fate = 'stored') AS n_stored,
    count(*) FILTER (fate = 'inserted') AS n_inserted
FROM runs LEFT JOIN fates USING (run_at, location_id)
GROUP BY run_at, location_id
