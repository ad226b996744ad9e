-- Uses: monthly_clicks, counted_clicks
FROM monthly_clicks NATURAL JOIN (
    SELECT code_module, code_presentation, id_student, max(loaded_at) AS last_loaded_at
    FROM counted_clicks GROUP BY ALL)
