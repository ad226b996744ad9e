-- Uses: graded_features, horizons
WITH coded AS (
    SELECT * REPLACE (
        (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender,
        (dense_rank() OVER (ORDER BY highest_education) - 1)::INT AS highest_education,
        (dense_rank() OVER (ORDER BY imd_band) - 1)::INT AS imd_band,
        (dense_rank() OVER (ORDER BY age_band) - 1)::INT AS age_band,
        (dense_rank() OVER (ORDER BY disability) - 1)::INT AS disability)
    FROM graded_features
), cut AS (
    SELECT *, list_slice(list_value(*COLUMNS('assessment_._score')), 1, months) AS slots,
           list_slice(list_value(*COLUMNS('vle_click_month_.')), 1, months) AS clicks
    FROM coded, horizons
), filled AS (
    SELECT *, [coalesce(slot, list_avg(slots)) FOR slot IN slots] AS scores FROM cut
)
SELECT months, code_module, code_presentation, id_student, gender, highest_education, imd_band,
       age_band, disability, region, num_of_prev_attempts, studied_credits,
       module_presentation_length, course_difficulty,
       scores[1] AS assessment_1_score, scores[2] AS assessment_2_score,
       scores[3] AS assessment_3_score, scores[4] AS assessment_4_score,
       scores[5] AS assessment_5_score, scores[6] AS assessment_6_score,
       scores[7] AS assessment_7_score,
       clicks[1] AS vle_click_month_1, clicks[2] AS vle_click_month_2,
       clicks[3] AS vle_click_month_3, clicks[4] AS vle_click_month_4,
       clicks[5] AS vle_click_month_5, clicks[6] AS vle_click_month_6,
       clicks[7] AS vle_click_month_7,
       list_avg(slots) AS average_score, list_sum(clicks)::DOUBLE / months AS vle_click_average,
       CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 0
            WHEN final_result IN ('Pass', 'Distinction') THEN 1 END AS label
FROM filled
WHERE num_of_prev_attempts IS NOT NULL AND studied_credits IS NOT NULL
