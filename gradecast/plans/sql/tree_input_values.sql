-- One row per horizon, enrolment and feature, with the indicator of only the row's own region.
-- Uses: build_tree_inputs
SELECT months, code_module, code_presentation, id_student, label, feature, value::DOUBLE AS value
FROM build_tree_inputs UNPIVOT (value FOR feature IN (
    COLUMNS(* EXCLUDE (months, code_module, code_presentation, id_student, region, label))))
UNION ALL
SELECT months, code_module, code_presentation, id_student, label,
       'region__' || coalesce(region, 'nan'), 1
FROM build_tree_inputs WHERE region IS DISTINCT FROM 'nan'
