-- Uses: students, daily_clicks, submissions
WITH click_lists AS (
    SELECT code_module, code_presentation, id_student,
           list(struct_pack(id_site, date, activity_type, sum_click) ORDER BY id_site, date) AS vles
    FROM daily_clicks GROUP BY ALL
), submission_lists AS (
    SELECT code_module, code_presentation, id_student,
           list(struct_pack(id_assessment, date_submitted, score, assessment_type, date, weight)
                ORDER BY date_submitted, id_assessment, score) AS assessments
    FROM submissions GROUP BY ALL
)
SELECT * FROM students NATURAL JOIN click_lists NATURAL JOIN submission_lists
