-- Uses: unscaled_features, normalize_features, horizons
WITH variants AS (
    SELECT 'before-normalization' AS variant, * FROM unscaled_features
    UNION ALL SELECT 'after-normalization', * FROM normalize_features
)
SELECT variant, months, code_module, code_presentation, id_student, num_of_prev_attempts,
       studied_credits, module_presentation_length, course_difficulty,
       list_slice(list_value(*COLUMNS('assessment_._score')), 1, months) AS scores,
       list_slice(list_value(*COLUMNS('vle_click_month_.')), 1, months) AS month_clicks, indicators
FROM variants, horizons
