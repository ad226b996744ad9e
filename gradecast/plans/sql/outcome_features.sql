-- One row per enrolment with a four-class outcome and each of its 28 whole-number features.
-- Uses: ordinal_codes, impute_column_mean
SELECT code_module, code_presentation, id_student, outcome, feature,
       greatest(floor(value), 0)::BIGINT AS value
FROM (SELECT * EXCLUDE (grade_imputed) FROM ordinal_codes NATURAL JOIN impute_column_mean)
UNPIVOT (value FOR feature IN (
    COLUMNS(* EXCLUDE (code_module, code_presentation, id_student, outcome))))
WHERE outcome IS NOT NULL
