-- The kinds of values per station and parameter.
SELECT
    location_id,
    coalesce(parameter, '(none)') AS parameter,
    count(*) AS n_rows,
    count(*) FILTER (value = -999) AS n_sentinel,
    count(*) FILTER (value < 0 AND value <> -999) AS n_other_negative,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
    count(*) FILTER (value >= 0 AND NOT isnan(value)) AS n_valid
FROM measurements
GROUP BY ALL
