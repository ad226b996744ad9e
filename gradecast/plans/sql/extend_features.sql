-- Uses: students, weighted_grades, monthly_clicks
SELECT students.*, assessments_amount, average_score, sum_clicks,
       avg(average_score) OVER (PARTITION BY code_module, code_presentation) AS course_difficulty,
       first_scores[1] AS assessment_1_score, first_scores[2] AS assessment_2_score,
       first_scores[3] AS assessment_3_score, first_scores[4] AS assessment_4_score,
       first_scores[5] AS assessment_5_score, first_scores[6] AS assessment_6_score,
       first_scores[7] AS assessment_7_score, COLUMNS('vle_click_month_.')
FROM students NATURAL JOIN weighted_grades NATURAL JOIN monthly_clicks
