-- The reports of approved or unknown weather stations, labelled by their address.
WITH reports AS (
    SELECT DISTINCT
        station_id, time, address IS NULL AS lacks_address,
        coalesce(address.city_district, address.suburb, address.city, 'Unknown')
            || '_' || coalesce(address.country_code, 'un') AS place,
        if(isnan(temp), NULL, temp) AS temp_ref, if(isnan(rhum), NULL, rhum) AS rhum_ref,
        if(isnan(prcp), NULL, prcp) AS prcp_ref, if(isnan(wdir), NULL, wdir) AS wdir_ref,
        if(isnan(wspd), NULL, wspd) AS wspd_ref, if(isnan(pres), NULL, pres) AS pres_ref
    FROM weather_observations LEFT JOIN weather_stations USING (station_id)
    WHERE (has_hourly OR latitude IS NULL)
        AND time BETWEEN TIMESTAMPTZ '2022-01-01 00:00:00Z' AND TIMESTAMPTZ '2025-01-15 00:00:00Z'
)
SELECT
    station_id, time,
    'weather_' || station_id || '_' || if(
        lacks_address, station_id, trim(regexp_replace(lower(place), '[^\pL\pN]+', '_', 'g'), '_')
    ) AS file_label,
    COLUMNS('_ref$')
FROM reports
