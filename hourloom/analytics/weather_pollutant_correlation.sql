-- Pearson's coefficient per station, pollutant and weather variable.
WITH stored AS (
    SELECT
        location_id, datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_id, datetime)))
            THEN COLUMNS(* EXCLUDE (location_id, datetime))
        END
    FROM station_hours
),
pairs AS (
    SELECT *, x IS NOT NULL AND y IS NOT NULL AS is_pair
    FROM stored
    UNPIVOT INCLUDE NULLS (x FOR pollutant IN (
        pm10_cams, pm2_5_cams, carbon_monoxide_cams, nitrogen_dioxide_cams,
        sulphur_dioxide_cams, ozone_cams
    ))
    UNPIVOT INCLUDE NULLS (y FOR weather_variable IN (
        temperature_2m, relative_humidity_2m, precipitation, rain, wind_speed_10m,
        pressure_msl, boundary_layer_height
    ))
)
SELECT
    location_id, pollutant, weather_variable,
    count(*) FILTER (is_pair) AS n_hours,
    CASE WHEN n_hours >= 24
        AND count(DISTINCT x) FILTER (is_pair) > 1 AND count(DISTINCT y) FILTER (is_pair) > 1
        THEN corr(x, y)
    END AS correlation
FROM pairs
GROUP BY location_id, pollutant, weather_variable
