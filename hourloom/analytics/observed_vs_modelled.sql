-- The error of modelled air quality against the sensors' hourly means.
WITH observed AS (
    SELECT location_id, parameter, to_timestamp(floor(epoch(datetime) / 3600) * 3600) AS hour, avg(value) AS observed
    FROM measurements
    WHERE units = 'µg/m³' AND value >= 0 AND NOT isnan(value)
    GROUP BY ALL
),
pairs AS (
    SELECT
        o.*,
        CAST(CASE parameter
            WHEN 'pm25' THEN pm2_5_cams
            WHEN 'pm10' THEN pm10_cams
            WHEN 'co' THEN carbon_monoxide_cams
            WHEN 'no2' THEN nitrogen_dioxide_cams
            WHEN 'so2' THEN sulphur_dioxide_cams
            WHEN 'o3' THEN ozone_cams
        END AS DOUBLE) AS modelled
    FROM observed o JOIN station_hours h ON h.location_id = o.location_id AND h.datetime = o.hour
)
SELECT
    location_id, parameter,
    count(*) AS n_hours,
    avg(observed) AS mean_observed,
    avg(modelled) AS mean_modelled,
    avg(abs(observed - modelled)) AS mae,
    sqrt(avg(pow(observed - modelled, 2))) AS rmse
FROM pairs
WHERE NOT isnan(modelled)
GROUP BY location_id, parameter
