-- Uses: graded_categories
SELECT (row_number() OVER (ORDER BY column_no, value) - 1)::INT AS indicator_index,
       column_name, value,
       (row_number() OVER (PARTITION BY column_no ORDER BY value) - 1)::INT AS code,
       column_name || '__' || coalesce(value, 'nan') AS indicator_name, count(*) AS n
FROM graded_categories
GROUP BY column_no, column_name, value
