-- Uses: judged_lines
WITH winners AS (
    SELECT fields[1] AS code_module, fields[2] AS code_presentation,
           try_cast(fields[3] AS BIGINT) AS id_student, fields[4] AS gender, fields[5] AS region,
           fields[6] AS highest_education, fields[7] AS imd_band, fields[8] AS age_band,
           try_cast(fields[9] AS INT) AS num_of_prev_attempts,
           try_cast(fields[10] AS INT) AS studied_credits, fields[11] AS disability,
           fields[12] AS final_result, line_id
    FROM judged_lines WHERE feed = 'studentInfo' AND status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY code_module, code_presentation, id_student)
), different AS (
    SELECT code_module, code_presentation, id_student, true AS is_different
    FROM (SELECT * EXCLUDE (line_id) FROM winners EXCEPT FROM student_info)
), existing AS (
    SELECT code_module, code_presentation, id_student, true AS existed FROM student_info
)
SELECT winners.*, CASE WHEN existed IS NULL THEN 'inserted' WHEN is_different THEN 'updated'
                       ELSE 'unchanged' END AS action
FROM winners NATURAL LEFT JOIN different NATURAL LEFT JOIN existing
UNION ALL
SELECT *, NULL, 'unchanged'
FROM student_info ANTI JOIN winners USING (code_module, code_presentation, id_student)
