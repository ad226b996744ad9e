-- Uses: graded_features, graded_numbers, graded_categories
WITH newest AS (SELECT max(code_presentation) FROM graded_features),
bounds AS (
    SELECT column_name, min(value) AS low, max(value) AS high
    FROM graded_numbers WHERE code_presentation < (FROM newest) GROUP BY ALL
), known AS (
    SELECT DISTINCT column_no, value FROM graded_categories WHERE code_presentation < (FROM newest)
), scaled AS (
    SELECT code_module, code_presentation, id_student, column_name,
           (value - low) / if(high = low, 1, high - low) AS value
    FROM graded_numbers LEFT JOIN bounds USING (column_name)
    WHERE code_presentation = (FROM newest)
), encoded AS (
    SELECT code_module, code_presentation, id_student,
           coalesce(list((own.value IS NOT DISTINCT FROM known.value)::INT
                         ORDER BY known.column_no, known.value)
                    FILTER (known.column_no IS NOT NULL), []) AS indicators
    FROM graded_categories own LEFT JOIN known ON own.column_no = known.column_no
    WHERE column_name != 'final_result' GROUP BY ALL
)
SELECT *, (6 - coalesce(list_sum(indicators), 0))::INT AS n_unseen
FROM scaled PIVOT (first(value) FOR column_name IN (
    num_of_prev_attempts, studied_credits, module_presentation_length, average_score, sum_clicks,
    course_difficulty, assessment_1_score, assessment_2_score, assessment_3_score,
    assessment_4_score, assessment_5_score, assessment_6_score, assessment_7_score,
    vle_click_month_1, vle_click_month_2, vle_click_month_3, vle_click_month_4, vle_click_month_5,
    vle_click_month_6, vle_click_month_7)) wide
JOIN encoded USING (code_module, code_presentation, id_student)
