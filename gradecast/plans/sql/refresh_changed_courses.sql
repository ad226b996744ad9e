-- Uses: extend_features, students, counted_clicks, submissions
WITH cutoff AS (SELECT TIMESTAMPTZ '2024-12-01 00:00:00+00'),
old_grades AS (
    SELECT code_module, code_presentation, id_student,
           CASE WHEN count(score) < count(*) THEN NULL
                WHEN sum(weight) > 0 THEN sum(score * weight) / sum(weight)
                ELSE avg(score) END AS old_average_score
    FROM submissions WHERE loaded_at < (FROM cutoff) GROUP BY ALL
), old_clicks AS (
    SELECT code_module, code_presentation, id_student, sum(sum_click)::BIGINT AS old_sum_clicks
    FROM counted_clicks WHERE loaded_at < (FROM cutoff) GROUP BY ALL
), old_table AS (
    SELECT code_module, code_presentation, id_student, old_average_score, old_sum_clicks,
           avg(old_average_score) OVER (PARTITION BY code_module, code_presentation)
               AS old_course_difficulty
    FROM students NATURAL JOIN old_grades NATURAL JOIN old_clicks
), touched_courses AS (
    SELECT code_module, code_presentation, true AS is_touched
    FROM student_vle WHERE loaded_at >= (FROM cutoff)
    UNION
    SELECT code_module, code_presentation, true FROM submissions WHERE loaded_at >= (FROM cutoff)
)
SELECT code_module, code_presentation, id_student, assessments_amount, average_score, sum_clicks,
       course_difficulty, old_average_score, old_sum_clicks, old_course_difficulty,
       is_touched IS NOT NULL AS touched
FROM extend_features NATURAL LEFT JOIN old_table NATURAL LEFT JOIN touched_courses
