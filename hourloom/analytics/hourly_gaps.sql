-- Consecutive PM2.5 values that are more than an hour apart, and the stored rows between them.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) AS row_no
    FROM station_hours
)
SELECT
    location_id,
    lag(datetime) OVER known AS last_before,
    datetime AS first_after,
    CAST(ceil((epoch_us(datetime) - epoch_us(lag(datetime) OVER known)) / 3.6e9) AS BIGINT) - 1
        AS missing_hours,
    row_no - lag(row_no) OVER known - 1 AS n_null_rows
FROM numbered
WHERE NOT isnan(pm2_5_cams)
WINDOW known AS (PARTITION BY location_id ORDER BY datetime)
QUALIFY missing_hours > 0
