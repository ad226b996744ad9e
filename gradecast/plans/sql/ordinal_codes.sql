-- Uses: extend_features
SELECT code_module, code_presentation, id_student,
       (dense_rank() OVER (ORDER BY code_module) - 1)::INT AS module_code,
       (dense_rank() OVER (ORDER BY code_presentation) - 1)::INT AS presentation_code,
       (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender,
       (dense_rank() OVER (ORDER BY region) - 1)::INT AS region,
       (dense_rank() OVER (ORDER BY highest_education) - 1)::INT AS highest_education,
       (dense_rank() OVER (ORDER BY imd_band) - 1)::INT AS imd_band,
       (dense_rank() OVER (ORDER BY age_band) - 1)::INT AS age_band,
       (dense_rank() OVER (ORDER BY disability) - 1)::INT AS disability,
       CASE final_result WHEN 'Fail' THEN 0 WHEN 'Withdrawn' THEN 1 WHEN 'Pass' THEN 2
                         WHEN 'Distinction' THEN 3 END AS outcome
FROM extend_features
