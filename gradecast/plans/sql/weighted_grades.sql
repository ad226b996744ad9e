-- Uses: submissions
SELECT code_module, code_presentation, id_student,
       count(*) AS assessments_amount,
       sum(weight) AS total_weight,
       CASE WHEN count(score) < count(*) THEN NULL
            WHEN sum(weight) > 0 THEN sum(score * weight) / sum(weight)
            ELSE avg(score) END AS average_score,
       list(score ORDER BY date_submitted, id_assessment, score)[1:7] AS first_scores
FROM submissions
GROUP BY ALL
