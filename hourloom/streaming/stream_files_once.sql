-- The number of non-empty lines after the first, per feed file.
SELECT file_path, split_part(file_path, '/', 1) AS feed, count(*) AS n_lines
FROM (
    SELECT file_path, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
    FROM feed_files
    WHERE file_path LIKE 'air/%.csv' OR file_path LIKE 'weather/%.csv'
)
WHERE line <> ''
GROUP BY file_path
