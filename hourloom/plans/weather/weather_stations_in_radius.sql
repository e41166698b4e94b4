-- The weather stations within 100 km of the city centre.
SELECT
    station_id, name, country, latitude, longitude, if(isnan(elevation), NULL, elevation) AS elevation,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(latitude - 21.0285) / 2), 2)
        + cos(radians(21.0285)) * cos(radians(latitude)) * pow(sin(radians(longitude - 105.8542) / 2), 2)
    ))) AS distance_km
FROM weather_stations
WHERE distance_km <= 100
