-- Per station and pollutant, the local days whose level is above the health guideline.
WITH stored AS (
    SELECT
        location_id, datetime,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (location_id, datetime)))
            THEN COLUMNS(* EXCLUDE (location_id, datetime))
        END
    FROM station_hours
),
hours AS (
    SELECT
        location_id,
        CAST(timezone('UTC', datetime) + INTERVAL 7 HOUR AS DATE) AS local_day,
        CAST(COLUMNS('^(pm10|pm2_5|carbon_monoxide|nitrogen_dioxide|sulphur_dioxide)_cams$') AS DOUBLE),
        CASE WHEN count(stored.ozone_cams) OVER shift >= 6
            THEN avg(CAST(stored.ozone_cams AS DOUBLE)) OVER shift
        END AS ozone_cams
    FROM stored
    WINDOW shift AS (
        PARTITION BY location_id ORDER BY epoch_us(datetime) RANGE 28799999999 PRECEDING
    )
),
days AS (
    SELECT
        location_id, pollutant, local_day,
        if(pollutant = 'ozone_cams', max(value), avg(value)) AS level
    FROM hours UNPIVOT (value FOR pollutant IN (COLUMNS('_cams$')))
    GROUP BY location_id, pollutant, local_day
    HAVING count(*) >= 18
)
SELECT
    location_id, pollutant,
    CAST(guideline AS DOUBLE) AS guideline,
    count(*) AS n_days,
    count(*) FILTER (level > guideline) AS n_days_above,
    max(level) AS highest_level,
    max(local_day) FILTER (level > guideline) AS last_day_above
FROM days
JOIN (
    VALUES ('pm2_5_cams', 15), ('pm10_cams', 45), ('nitrogen_dioxide_cams', 25),
        ('sulphur_dioxide_cams', 40), ('carbon_monoxide_cams', 4000), ('ozone_cams', 100)
) guidelines (pollutant, guideline) USING (pollutant)
GROUP BY location_id, pollutant, guidelines.guideline
