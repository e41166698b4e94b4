-- The exact numbers of stations, sensors and station-hours per UTC month and overall.
SELECT
    coalesce(month, 'all') AS period, count(*) AS n_rows,
    count(DISTINCT location_id) AS n_stations,
    count(DISTINCT sensors_id) AS n_sensors,
    count(DISTINCT (location_id, floor(epoch(datetime) / 3600))) AS n_station_hours
FROM (SELECT *, strftime(timezone('UTC', datetime), '%Y-%m') AS month FROM measurements)
WHERE datetime IS NOT NULL
GROUP BY ROLLUP (month) ORDER BY period
