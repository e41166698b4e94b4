-- Each station's request windows since 2023, stepped through one by one.
WITH RECURSIVE windows AS (
    SELECT
        location_id, end_date, 0 AS window_no, start_date AS window_start,
        greatest(start_date, TIMESTAMPTZ '2023-01-01 00:00:00Z') AS window_end
    FROM stations
    UNION ALL
    SELECT
        location_id, end_date, window_no + 1, window_end,
        least(timezone('UTC', ahead - to_days(day(ahead) - 1)), end_date)
    FROM (SELECT *, timezone('UTC', window_end) + INTERVAL 32 DAY AS ahead FROM windows)
    WHERE window_end < end_date
)
SELECT location_id, window_no, window_start, window_end FROM windows WHERE window_no > 0
