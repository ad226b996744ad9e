-- Uses: counted_clicks
SELECT code_module, code_presentation, id_student, id_site, date, activity_type,
       sum(sum_click)::BIGINT AS sum_click
FROM counted_clicks
GROUP BY ALL
