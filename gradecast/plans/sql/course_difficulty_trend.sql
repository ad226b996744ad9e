-- Uses: extend_features
WITH figures AS (
    SELECT code_module, code_presentation, count(average_score) AS n_graded,
           any_value(course_difficulty) AS course_difficulty,
           avg(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1
                    WHEN final_result IN ('Pass', 'Distinction') THEN 0 END) AS fail_rate
    FROM extend_features GROUP BY ALL
)
SELECT *, lag(code_presentation) OVER w AS previous_presentation,
       lag(course_difficulty) OVER w AS previous_difficulty,
       lag(fail_rate) OVER w AS previous_fail_rate
FROM figures
WINDOW w AS (PARTITION BY code_module ORDER BY code_presentation)
