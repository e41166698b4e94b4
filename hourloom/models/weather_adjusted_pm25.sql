-- Least squares per station, by taking one predictor after another out of all that follow it.
-- A predictor of which next to nothing is left depends on the earlier ones, and is passed over.
WITH used AS (
    SELECT
        location_id, datetime, CAST(pm2_5_cams AS DOUBLE) AS pm, ln(pm) AS y,
        CAST(temperature_2m AS DOUBLE) AS a, CAST(relative_humidity_2m AS DOUBLE) AS b,
        CAST(precipitation AS DOUBLE) AS c, CAST(wind_speed_10m AS DOUBLE) AS d,
        CAST(pressure_msl AS DOUBLE) AS e
    FROM station_hours
    WHERE pm2_5_cams > 0 AND isfinite(pm + a + b + c + d + e)
    QUALIFY count(*) OVER (PARTITION BY location_id) >= 168
),
scaled AS (
    SELECT
        location_id, datetime, pm, y - avg(y) OVER s AS centred, y - avg(y) OVER s AS y,
        coalesce((COLUMNS('^[a-e]$') - avg(COLUMNS('^[a-e]$')) OVER s)
            / nullif(stddev_pop(COLUMNS('^[a-e]$')) OVER s, 0), 0) AS "\0"
    FROM used WINDOW s AS (PARTITION BY location_id)
),
without_a AS (
    SELECT location_id, datetime, pm, centred, COLUMNS('^[b-ey]$')
        - if(var_pop(a) OVER s > 1e-11, a * regr_slope(COLUMNS('^[b-ey]$'), a) OVER s, 0) AS "\0"
    FROM scaled WINDOW s AS (PARTITION BY location_id)
),
without_b AS (
    SELECT location_id, datetime, pm, centred, COLUMNS('^[c-ey]$')
        - if(var_pop(b) OVER s > 1e-11, b * regr_slope(COLUMNS('^[c-ey]$'), b) OVER s, 0) AS "\0"
    FROM without_a WINDOW s AS (PARTITION BY location_id)
),
without_c AS (
    SELECT location_id, datetime, pm, centred, COLUMNS('^[dey]$')
        - if(var_pop(c) OVER s > 1e-11, c * regr_slope(COLUMNS('^[dey]$'), c) OVER s, 0) AS "\0"
    FROM without_b WINDOW s AS (PARTITION BY location_id)
),
without_d AS (
    SELECT location_id, datetime, pm, centred, COLUMNS('^[ey]$')
        - if(var_pop(d) OVER s > 1e-11, d * regr_slope(COLUMNS('^[ey]$'), d) OVER s, 0) AS "\0"
    FROM without_c WINDOW s AS (PARTITION BY location_id)
),
residuals AS (
    SELECT location_id, datetime, pm, centred,
        y - if(var_pop(e) OVER s > 1e-11, e * regr_slope(y, e) OVER s, 0) AS residual
    FROM without_d WINDOW s AS (PARTITION BY location_id)
),
fitted AS (
    SELECT *,
        CASE WHEN min(pm) OVER s < max(pm) OVER s
            THEN 1 - var_pop(residual) OVER s / var_pop(centred) OVER s
        END AS r_squared
    FROM residuals WINDOW s AS (PARTITION BY location_id)
)
SELECT
    location_id,
    CAST(datetime + INTERVAL 7 HOUR AS DATE) AS local_day,
    count(*) AS n_hours,
    avg(pm) AS pm2_5_mean,
    avg(pm / exp(centred - residual)) AS adjusted_mean,
    max(r_squared) AS r_squared
FROM fitted
GROUP BY ALL
