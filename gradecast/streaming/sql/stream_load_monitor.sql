SELECT code_module, code_presentation, make_timestamp(epoch_us(loaded_at))::DATE AS load_day,
       count(*) AS n_rows, count(*) FILTER (activity_type IS NULL) AS n_unknown_site,
       count(*) FILTER (date IS NULL OR sum_click IS NULL) AS n_incomplete,
       coalesce(sum(sum_click), 0)::BIGINT AS sum_clicks,
       min(date) AS first_day, max(date) AS last_day
FROM student_vle NATURAL LEFT JOIN vle
GROUP BY ALL
