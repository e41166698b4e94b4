-- The rows, repeats, time range and misplaced rows of every daily file.
SELECT
    location_id, file_day,
    count(*) AS n_rows,
    count(*) - count(DISTINCT (sensors_id, parameter, datetime)) AS n_repeats,
    min(datetime) AS first_time,
    max(datetime) AS last_time,
    count(*) FILTER (
        strftime(timezone('UTC', datetime), '%Y-%m') <> strftime(file_day, '%Y-%m')
    ) AS n_other_month,
    CASE WHEN count(start_date) > 0
        THEN count(*) FILTER (datetime < start_date OR datetime > end_date)
    END AS n_outside
FROM measurements LEFT JOIN stations USING (location_id)
GROUP BY location_id, file_day
