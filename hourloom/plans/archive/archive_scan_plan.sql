-- Every month of every year of each station's life, with its folder and number of daily files.
WITH years AS (
    SELECT
        location_id,
        CAST(unnest(generate_series(
            year(timezone('UTC', start_date)), year(timezone('UTC', end_date))
        )) AS INT) AS year
    FROM stations
),
months AS (SELECT *, CAST(unnest(generate_series(1, 12)) AS INT) AS month FROM years),
files AS (
    SELECT DISTINCT location_id, year(file_day) AS year, month(file_day) AS month, file_day
    FROM measurements
)
SELECT
    location_id, months.year, months.month,
    if(months.month <= 6, 'H1', 'H2') AS semester,
    printf(
        'records/csv.gz/locationid=%d/year=%d/month=%02d/', location_id, months.year, months.month
    ) AS prefix,
    count(file_day) AS n_files
FROM months LEFT JOIN files USING (location_id, year, month)
GROUP BY ALL
