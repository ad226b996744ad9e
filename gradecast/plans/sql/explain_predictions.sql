-- Uses: predict_stored_trees, leaf_summary, nearest_foils
-- Uses: decision_paths, contrastive_rules, supporting_rules
WITH paths AS (
    SELECT months, code_module, code_presentation, id_student,
           list(struct_pack(node_no, sentence) ORDER BY step) AS steps
    FROM decision_paths GROUP BY ALL
), contrasts AS (
    SELECT months, code_module, code_presentation, id_student,
           list(struct_pack(feature, low, high, value, wording) ORDER BY feature) AS broken
    FROM contrastive_rules GROUP BY ALL
), supports AS (
    SELECT months, code_module, code_presentation, id_student,
           list(struct_pack(feature, low, high, value, wording) ORDER BY feature) AS satisfied
    FROM supporting_rules GROUP BY ALL
)
SELECT code_module, code_presentation, id_student, prediction, leaf_no, impurity, fail_mass,
       pass_mass, coalesce(steps, []) AS path, foil_no, distance,
       coalesce(broken, []) AS contrastive, coalesce(satisfied, []) AS supporting
FROM predict_stored_trees NATURAL JOIN leaf_summary NATURAL LEFT JOIN nearest_foils
NATURAL LEFT JOIN paths NATURAL LEFT JOIN contrasts NATURAL LEFT JOIN supports
WHERE importance = 1 AND months = 6
