-- Uses: numeric_features
WITH with_grade AS (
    SELECT * REPLACE (coalesce(average_score, avg(average_score) OVER ()) AS average_score),
           average_score IS NULL AS grade_imputed
    FROM numeric_features
)
SELECT code_module, code_presentation, id_student,
       coalesce(COLUMNS('attempts|credits|length|score|click|difficulty'), 0), grade_imputed
FROM with_grade
