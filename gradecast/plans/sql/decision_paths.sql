-- Uses: predict_stored_trees, leaf_paths, tree_input_values
SELECT months, code_module, code_presentation, id_student, step, node_no, feature, threshold,
       coalesce(own.value, 0) AS value,
       printf('The %s was %s %.1f for the sample, namely %.1f.', replace(feature, '_', ' '),
              if(side = 'left', 'smaller or equal to', 'larger than'), threshold,
              coalesce(own.value, 0)) AS sentence
FROM predict_stored_trees NATURAL JOIN leaf_paths
LEFT JOIN tree_input_values own USING (months, code_module, code_presentation, id_student, feature)
WHERE importance = 1
