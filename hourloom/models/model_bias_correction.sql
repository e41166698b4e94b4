-- Per station, the least-squares line from modelled to measured PM2.5, and its residuals.
WITH series AS (
    SELECT location_id, to_timestamp(floor(epoch(datetime) / 3600) * 3600) AS hour, avg(value) AS observed
    FROM measurements
    WHERE parameter = 'pm25' AND datetime IS NOT NULL AND value >= 0 AND NOT isnan(value)
    GROUP BY ALL
),
pairs AS (
    SELECT s.location_id, observed, CAST(pm2_5_cams AS DOUBLE) AS modelled
    FROM series s JOIN station_hours h ON h.location_id = s.location_id AND h.datetime = s.hour
    WHERE NOT isnan(pm2_5_cams)
),
lines AS (
    SELECT
        location_id,
        count(*) AS n_hours,
        regr_intercept(observed, modelled) AS intercept,
        regr_slope(observed, modelled) AS slope
    FROM pairs
    GROUP BY location_id
    HAVING count(*) >= 48 AND count(DISTINCT modelled) > 1
)
SELECT
    lines.*,
    sqrt(avg(pow(observed - modelled, 2))) AS rmse_before,
    sqrt(avg(pow(observed - intercept - slope * modelled, 2))) AS rmse_after
FROM lines JOIN pairs USING (location_id)
GROUP BY ALL
