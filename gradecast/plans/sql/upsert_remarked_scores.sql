-- Uses: judged_lines, submissions, weighted_grades
WITH winners AS (
    SELECT try_cast(fields[1] AS BIGINT) AS id_assessment,
           try_cast(fields[2] AS BIGINT) AS id_student, try_cast(fields[5] AS DOUBLE) AS score
    FROM judged_lines WHERE feed = 'studentAssessment' AND status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id_assessment, id_student)
), merged AS (
    SELECT id_assessment, id_student, score, 'kept' AS origin
    FROM submissions ANTI JOIN winners USING (id_assessment, id_student)
    UNION ALL
    SELECT *, 'replaced' FROM winners SEMI JOIN submissions USING (id_assessment, id_student)
    UNION ALL
    SELECT *, 'added' FROM winners ANTI JOIN submissions USING (id_assessment, id_student)
), regraded AS (
    SELECT code_module, code_presentation, id_student,
           count(*) FILTER (origin = 'replaced') AS n_replaced,
           count(*) FILTER (origin = 'added') AS n_added,
           CASE WHEN count(score) < count(*) THEN NULL
                WHEN sum(weight) > 0 THEN sum(score * weight) / sum(weight)
                ELSE avg(score) END AS new_grade
    FROM merged JOIN assessments USING (id_assessment) GROUP BY ALL
)
SELECT code_module, code_presentation, id_student, n_replaced, n_added,
       average_score AS old_grade, new_grade
FROM regraded NATURAL LEFT JOIN weighted_grades
WHERE n_replaced + n_added > 0
