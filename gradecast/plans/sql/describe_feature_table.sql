-- Uses: graded_numbers, graded_indicators, category_vocabulary
WITH numbers AS (
    SELECT column_name, value FROM graded_numbers
    UNION ALL SELECT indicator_name, max(flag) FROM graded_indicators
    GROUP BY code_module, code_presentation, id_student, indicator_name
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM numbers GROUP BY ALL
UNION ALL BY NAME
SELECT column_name, sum(if(value IS NULL, 0, n))::BIGINT AS n, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_n
FROM category_vocabulary GROUP BY ALL
