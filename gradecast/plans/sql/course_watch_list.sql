-- Uses: predict_stored_trees, build_tree_inputs
SELECT code_module, code_presentation, months,
       row_number() OVER (PARTITION BY code_module, code_presentation, months
                          ORDER BY fail_share DESC, average_score, id_student)::INT AS place,
       id_student, fail_share, average_score
FROM predict_stored_trees NATURAL JOIN student_registration
JOIN build_tree_inputs USING (months, code_module, code_presentation, id_student)
WHERE importance = 1 AND prediction = 0
  AND (date_unregistration IS NULL OR date_unregistration >= 30 * months)
QUALIFY place <= 20
