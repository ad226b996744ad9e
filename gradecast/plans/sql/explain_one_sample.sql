-- Uses: explain_predictions
FROM explain_predictions ORDER BY code_module, code_presentation, id_student LIMIT 1 OFFSET 5
