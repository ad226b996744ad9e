-- Uses: graded_numbers
WITH earlier AS (
    SELECT cohort.code_presentation, cohort.column_name, count(value) AS earlier_n,
           avg(value) AS earlier_mean, stddev_samp(value) AS earlier_stddev,
           min(value) AS low, max(value) AS high
    FROM (SELECT DISTINCT code_presentation, column_name FROM graded_numbers) cohort
    LEFT JOIN graded_numbers past
      ON past.column_name = cohort.column_name AND past.code_presentation < cohort.code_presentation
    GROUP BY ALL
)
SELECT code_presentation, column_name AS feature, count(value) AS n, avg(value) AS mean,
       earlier_n, earlier_mean, earlier_stddev,
       if(earlier_n > 0, count(*) FILTER (value < low OR value > high), NULL) AS n_outside
FROM graded_numbers NATURAL JOIN earlier
GROUP BY code_presentation, column_name, earlier_n, earlier_mean, earlier_stddev
