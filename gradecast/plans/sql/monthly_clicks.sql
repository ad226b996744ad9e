-- Uses: counted_clicks
SELECT code_module, code_presentation, id_student,
       sum(if(month = 1, sum_click, 0))::BIGINT AS vle_click_month_1,
       sum(if(month = 2, sum_click, 0))::BIGINT AS vle_click_month_2,
       sum(if(month = 3, sum_click, 0))::BIGINT AS vle_click_month_3,
       sum(if(month = 4, sum_click, 0))::BIGINT AS vle_click_month_4,
       sum(if(month = 5, sum_click, 0))::BIGINT AS vle_click_month_5,
       sum(if(month = 6, sum_click, 0))::BIGINT AS vle_click_month_6,
       sum(if(month = 7, sum_click, 0))::BIGINT AS vle_click_month_7,
       sum(sum_click)::BIGINT AS sum_clicks
FROM counted_clicks
GROUP BY ALL
