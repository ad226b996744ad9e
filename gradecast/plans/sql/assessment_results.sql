-- Uses: submissions
SELECT id_assessment, plan.code_module, plan.code_presentation, plan.assessment_type,
       count(id_student) AS n_submissions, count(DISTINCT id_student) AS n_students,
       count(id_student) - count(score) AS n_unscored, count(*) FILTER (score < 40) AS n_failed,
       count(*) FILTER (is_banked = 1) AS n_banked,
       count(*) FILTER (date_submitted > plan.date) AS n_late,
       avg(score) AS mean_score, median(score) AS median_score
FROM assessments plan LEFT JOIN submissions USING (id_assessment)
GROUP BY ALL
