-- The clock hours of each station's life, and how many of them have a valid reading.
SELECT
    s.location_id,
    CAST(if(
        start_date > end_date, 0, floor(epoch(end_date) / 3600) - floor(epoch(start_date) / 3600) + 1
    ) AS BIGINT) AS expected_hours,
    count(DISTINCT floor(epoch(datetime) / 3600)) AS observed_hours,
    count(DISTINCT floor(epoch(datetime) / 3600)) FILTER (parameter = 'pm25') AS pm25_hours,
    observed_hours / nullif(expected_hours, 0) AS coverage,
    min(datetime) AS first_reading,
    max(datetime) AS last_reading
FROM stations s
LEFT JOIN (SELECT * FROM measurements WHERE value >= 0 AND NOT isnan(value)) m
    ON m.location_id = s.location_id AND datetime BETWEEN start_date AND end_date
GROUP BY s.location_id, start_date, end_date
