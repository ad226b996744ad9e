-- Uses: numeric_features, graded_indicators
SELECT *
FROM numeric_features NATURAL JOIN (
    SELECT code_module, code_presentation, id_student,
           list(flag ORDER BY indicator_index) AS indicators
    FROM graded_indicators GROUP BY ALL)
