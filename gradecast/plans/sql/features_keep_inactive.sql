-- Uses: submissions, monthly_clicks
WITH grades AS (
    SELECT code_module, code_presentation, id_student, count(*) AS amount,
           CASE WHEN sum(weight) FILTER (score IS NOT NULL) > 0
                THEN sum(score * weight) / sum(weight) FILTER (score IS NOT NULL)
                ELSE avg(score) END AS average_score
    FROM submissions GROUP BY ALL
)
SELECT code_module, code_presentation, id_student,
       coalesce(amount, 0) AS assessments_amount, average_score,
       avg(average_score) OVER (PARTITION BY code_module, code_presentation) AS course_difficulty,
       coalesce(COLUMNS('click'), 0), final_result
FROM student_info NATURAL LEFT JOIN grades NATURAL LEFT JOIN monthly_clicks
