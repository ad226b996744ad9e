-- Uses: predict_stored_trees, nearest_foils, rules_below_splits, foil_rules, tree_input_values
WITH remaining AS (
    SELECT importance, months, leaf_no, feature, low, high, wording
    FROM nearest_foils NATURAL JOIN rules_below_splits own
    WHERE importance = 1 AND NOT EXISTS (
        FROM foil_rules foil
        WHERE foil.importance = own.importance AND foil.months = own.months
          AND foil.leaf_no = own.leaf_no AND foil.feature = own.feature
          AND (foil.low IS NOT DISTINCT FROM own.low AND foil.high IS NOT DISTINCT FROM own.high
               OR foil.sign != own.sign AND (foil.low = own.high OR foil.high = own.low)))
)
SELECT months, code_module, code_presentation, id_student, feature, low, high,
       coalesce(own.value, 0) AS value, wording,
       printf('The %s was %s for the sample, namely %.1f.', replace(feature, '_', ' '), wording,
              coalesce(own.value, 0)) AS sentence
FROM predict_stored_trees NATURAL JOIN remaining
LEFT JOIN tree_input_values own USING (months, code_module, code_presentation, id_student, feature)
