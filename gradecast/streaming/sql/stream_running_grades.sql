-- Uses: weighted_grades, submissions
FROM weighted_grades NATURAL JOIN (
    SELECT code_module, code_presentation, id_student, max(loaded_at) AS last_loaded_at
    FROM submissions GROUP BY ALL)
