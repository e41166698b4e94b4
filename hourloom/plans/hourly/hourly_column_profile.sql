-- The position, type, filled count and range of every column of the stored table.
WITH described AS (
    SELECT
        column_name,
        CAST(row_number() OVER () AS INT) AS column_no,
        lower(split_part(column_type, ' ', 1)) AS data_type
    FROM (DESCRIBE station_hours)
),
numbers AS (
    SELECT CASE WHEN NOT isnan(CAST(COLUMNS(*) AS DOUBLE)) THEN CAST(COLUMNS(*) AS DOUBLE) END
    FROM (SELECT * REPLACE (epoch(datetime) AS datetime) FROM station_hours)
),
cells AS (SELECT * FROM numbers UNPIVOT (value FOR column_name IN (COLUMNS(*))))
SELECT
    column_name, column_no, data_type,
    (SELECT count(*) FROM station_hours) AS n_rows,
    count(value) AS n_filled,
    min(value) FILTER (data_type IN ('float', 'double')) AS min_value,
    max(value) FILTER (data_type IN ('float', 'double')) AS max_value
FROM described LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no, data_type
