-- Uses: graded_numbers, unscaled_features
WITH scaled AS (
    SELECT code_module, code_presentation, id_student, column_name,
           (value - min(value) OVER w)
               / coalesce(nullif(max(value) OVER w - min(value) OVER w, 0), 1) AS value
    FROM graded_numbers WINDOW w AS (PARTITION BY column_name)
)
SELECT wide.*, indicators
FROM scaled PIVOT (first(value) FOR column_name IN (
    num_of_prev_attempts, studied_credits, module_presentation_length, average_score, sum_clicks,
    course_difficulty, assessment_1_score, assessment_2_score, assessment_3_score,
    assessment_4_score, assessment_5_score, assessment_6_score, assessment_7_score,
    vle_click_month_1, vle_click_month_2, vle_click_month_3, vle_click_month_4, vle_click_month_5,
    vle_click_month_6, vle_click_month_7)) wide
JOIN unscaled_features USING (code_module, code_presentation, id_student)
