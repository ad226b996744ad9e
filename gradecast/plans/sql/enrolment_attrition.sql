-- Uses: monthly_clicks, weighted_grades
SELECT code_module, code_presentation, id_student, final_result,
       CASE WHEN student_registration.id_student IS NULL THEN 'no_registration'
            WHEN courses.code_module IS NULL THEN 'no_course'
            WHEN monthly_clicks.id_student IS NULL THEN 'no_clicks'
            WHEN weighted_grades.id_student IS NULL THEN 'no_submissions'
            WHEN average_score IS NULL THEN 'ungraded'
            WHEN num_of_prev_attempts IS NULL OR studied_credits IS NULL THEN 'incomplete'
            ELSE 'kept' END AS fate
FROM student_info NATURAL LEFT JOIN student_registration NATURAL LEFT JOIN courses
NATURAL LEFT JOIN monthly_clicks NATURAL LEFT JOIN weighted_grades
