-- One row per graded enrolment and numeric feature, nulls included.
-- Uses: numeric_features
FROM (FROM numeric_features WHERE average_score IS NOT NULL)
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS(* EXCLUDE (code_module, code_presentation, id_student))))
