-- The twenty numbers of the feature table, as doubles.
-- Uses: extend_features
SELECT code_module, code_presentation, id_student,
       COLUMNS('attempts|credits|length|score|click|difficulty')::DOUBLE
FROM extend_features
