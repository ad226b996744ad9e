-- Uses: judged_lines, counted_clicks
WITH delivered AS (
    SELECT fields[1] AS code_module, fields[2] AS code_presentation,
           try_cast(fields[3] AS BIGINT) AS id_student, try_cast(fields[4] AS BIGINT) AS id_site,
           try_cast(fields[5] AS INT) AS date,
           coalesce(try_cast(fields[6] AS BIGINT), 0) AS sum_click
    FROM judged_lines WHERE feed = 'studentVle' AND status = 'ok'
), all_clicks AS (
    SELECT *, false AS is_new FROM counted_clicks
    UNION ALL BY NAME
    SELECT delivered.*, floor(greatest(date, 0) / 30) + 1 AS month, true AS is_new
    FROM delivered NATURAL JOIN vle WHERE date IS NOT NULL
)
SELECT code_module, code_presentation, id_student,
       sum(if(month = 1, sum_click, 0))::BIGINT AS vle_click_month_1,
       sum(if(month = 2, sum_click, 0))::BIGINT AS vle_click_month_2,
       sum(if(month = 3, sum_click, 0))::BIGINT AS vle_click_month_3,
       sum(if(month = 4, sum_click, 0))::BIGINT AS vle_click_month_4,
       sum(if(month = 5, sum_click, 0))::BIGINT AS vle_click_month_5,
       sum(if(month = 6, sum_click, 0))::BIGINT AS vle_click_month_6,
       sum(if(month = 7, sum_click, 0))::BIGINT AS vle_click_month_7,
       sum(sum_click)::BIGINT AS sum_clicks, sum(if(is_new, sum_click, 0))::BIGINT AS added_clicks
FROM all_clicks
GROUP BY ALL
