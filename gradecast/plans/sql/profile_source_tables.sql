-- Uses: source_numbers
SELECT table_name, column_name, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM source_numbers
GROUP BY ALL
