-- Each station's nearest approved weather station within 30 km, by trying them all.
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
)
SELECT location_id AS aq_station_id, weather_station_id AS assigned_weather_station_id, distance_km
FROM assigned
