-- Uses: horizons, daily_clicks, submissions
WITH cases AS (
    SELECT months, code_module, code_presentation, id_student FROM student_info, horizons
), clicked AS (
    SELECT months, code_module, code_presentation, id_student, sum(sum_click) AS clicks
    FROM daily_clicks JOIN horizons ON date < 30 * months GROUP BY ALL
), handed_in AS (
    FROM submissions JOIN horizons ON date_submitted < 30 * months
), grades AS (
    SELECT months, code_module, code_presentation, id_student, count(*) AS submitted,
           CASE WHEN sum(weight) FILTER (score IS NOT NULL) > 0
                THEN sum(score * weight) / sum(weight) FILTER (score IS NOT NULL)
                ELSE avg(score) END AS grade
    FROM handed_in GROUP BY ALL
), skipped AS (
    SELECT months, code_module, code_presentation, id_student, count(*) AS missed
    FROM cases NATURAL JOIN assessments
    ANTI JOIN handed_in USING (months, id_student, id_assessment)
    WHERE date < 30 * months GROUP BY ALL
)
SELECT months, code_module, code_presentation, id_student,
       coalesce(clicks, 0)::BIGINT AS sum_clicks, coalesce(submitted, 0) AS n_submitted,
       coalesce(missed, 0) AS n_missed, grade,
       avg(grade) OVER (PARTITION BY months, code_module, code_presentation) AS course_grade
FROM cases NATURAL LEFT JOIN clicked NATURAL LEFT JOIN grades NATURAL LEFT JOIN skipped
