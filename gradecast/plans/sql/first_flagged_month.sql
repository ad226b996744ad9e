-- Uses: predict_stored_trees
WITH timeline AS (
    SELECT *, lag(prediction) OVER (student ORDER BY months) AS previous,
           max(prediction) OVER (student ORDER BY months DESC) = 0 AS stays_flagged
    FROM predict_stored_trees NATURAL JOIN student_registration
    WINDOW student AS (PARTITION BY importance, code_module, code_presentation, id_student)
)
SELECT importance, code_module, code_presentation, id_student,
       min(months) FILTER (prediction = 0) AS first_month,
       (count(*) FILTER (prediction = 0))::INT AS n_flagged,
       (count(*) FILTER (prediction != previous))::INT AS n_changes,
       min(months) FILTER (stays_flagged) AS steady_from,
       date_unregistration::BIGINT - 30 * first_month AS lead_days, label
FROM timeline
GROUP BY importance, code_module, code_presentation, id_student, date_unregistration, label
