-- Uses: source_numbers
WITH wanted(table_name, column_name, bins) AS (VALUES
    ('student_registration', 'date_registration', 30), ('assessments', 'date', 30),
    ('courses', 'module_presentation_length', 30), ('student_info', 'studied_credits', 40),
    ('student_assessment', 'date_submitted', 30), ('student_assessment', 'score', 50)
), ranges AS (
    SELECT table_name, column_name, bins,
           min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM source_numbers NATURAL JOIN wanted WHERE value IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT table_name, column_name,
           least(floor((value - lo) * bins / (hi - lo)) + 1, bins)::INT AS bin, count(*) AS n
    FROM source_numbers NATURAL JOIN ranges WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, bin, lo + (hi - lo) * (bin - 1) / bins AS bin_low,
       lo + (hi - lo) * bin / bins AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM ranges) NATURAL LEFT JOIN filled
