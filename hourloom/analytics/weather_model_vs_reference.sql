-- The error of modelled weather against the assigned weather station's reports.
WITH assigned AS (
    SELECT s.location_id, w.station_id AS weather_station_id, w.distance_km
    FROM stations s
    JOIN LATERAL (
        SELECT
            station_id,
            2 * 6371 * asin(least(1, sqrt(
                pow(sin(radians(latitude - s.lat) / 2), 2)
                + cos(radians(s.lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - s.lon) / 2), 2)
            ))) AS distance_km
        FROM weather_stations
        WHERE has_hourly
        ORDER BY distance_km, station_id
        LIMIT 1
    ) w ON w.distance_km <= 30
),
differences AS (
    SELECT
        location_id, weather_station_id,
        temperature_2m - temp AS temperature_2m,
        relative_humidity_2m - rhum AS relative_humidity_2m,
        precipitation - prcp AS precipitation,
        pressure_msl - pres AS pressure_msl,
        wind_speed_10m - wspd AS wind_speed_10m,
        wind_direction_10m - wdir - 360 * floor((wind_direction_10m - wdir + 180) / 360)
            AS wind_direction_10m
    FROM station_hours JOIN assigned USING (location_id)
    JOIN (SELECT DISTINCT * FROM weather_observations) ON station_id = weather_station_id AND time = datetime
)
SELECT
    location_id, variable, weather_station_id,
    count(*) AS n_hours, avg(error) AS bias, avg(abs(error)) AS mae
FROM differences UNPIVOT (error FOR variable IN (COLUMNS(* EXCLUDE (location_id, weather_station_id))))
WHERE NOT isnan(error)
GROUP BY ALL
