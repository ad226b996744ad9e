-- Uses: predict_stored_trees, foil_rules, tree_input_values
WITH observed AS (
    SELECT months, code_module, code_presentation, id_student, feature, foil_no, low, high,
           coalesce(value, 0) AS value, wording
    FROM predict_stored_trees NATURAL JOIN foil_rules
    LEFT JOIN tree_input_values USING (months, code_module, code_presentation, id_student, feature)
    WHERE importance = 1
)
SELECT *, printf('The %s of the sample is not %s; it''s %s.', replace(feature, '_', ' '), wording,
                 value::VARCHAR) AS sentence
FROM observed
WHERE value <= low OR value > high
