-- Every valid reading with its weather station's latest report, if that is at most 3 hours old.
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
readings AS (
    SELECT location_id, sensors_id, datetime, parameter, value, weather_station_id
    FROM measurements LEFT JOIN assigned USING (location_id)
    WHERE datetime IS NOT NULL AND value >= 0 AND NOT isnan(value)
),
reports AS (
    SELECT DISTINCT
        station_id, time AS weather_time,
        if(isnan(temp), NULL, temp) AS temp_ref, if(isnan(rhum), NULL, rhum) AS rhum_ref,
        if(isnan(wspd), NULL, wspd) AS wspd_ref, if(isnan(wdir), NULL, wdir) AS wdir_ref
    FROM weather_observations
)
SELECT
    readings.*,
    CASE WHEN weather_time >= datetime - INTERVAL 3 HOUR THEN COLUMNS('^weather_time$|_ref$') END
FROM readings
ASOF LEFT JOIN reports ON weather_station_id = station_id AND datetime >= weather_time
