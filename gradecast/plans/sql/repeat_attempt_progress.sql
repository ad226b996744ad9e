-- Uses: weighted_grades, monthly_clicks
SELECT code_module, code_presentation, id_student, (row_number() OVER w)::INT AS attempt_no,
       final_result, average_score AS grade, coalesce(sum_clicks, 0) AS sum_clicks,
       lag(code_presentation) OVER w AS previous_presentation,
       lag(final_result) OVER w AS previous_result, lag(average_score) OVER w AS previous_grade,
       lag(coalesce(sum_clicks, 0)) OVER w AS previous_clicks
FROM student_info NATURAL LEFT JOIN weighted_grades NATURAL LEFT JOIN monthly_clicks
WINDOW w AS (PARTITION BY code_module, id_student ORDER BY code_presentation)
QUALIFY attempt_no > 1
