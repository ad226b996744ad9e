-- Uses: build_tree_inputs, tree_input_values, leaf_summary
WITH RECURSIVE walk AS (
    SELECT importance, months, code_module, code_presentation, id_student, node_no, label
    FROM build_tree_inputs JOIN stored_trees USING (months) WHERE node_no = 0
    UNION ALL
    SELECT importance, months, code_module, code_presentation, id_student,
           if(coalesce(value, 0) <= threshold, left_no, right_no), walk.label
    FROM walk JOIN stored_trees USING (importance, months, node_no)
    LEFT JOIN tree_input_values USING (months, code_module, code_presentation, id_student, feature)
    WHERE left_no != -1
)
SELECT importance, months, code_module, code_presentation, id_student, leaf_no, prediction,
       fail_share, label
FROM (SELECT *, node_no AS leaf_no FROM walk) NATURAL JOIN leaf_summary
