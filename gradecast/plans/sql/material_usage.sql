-- Uses: counted_clicks
SELECT id_site, code_module, code_presentation, activity_type,
       count(DISTINCT id_student) AS n_students, coalesce(sum(sum_click), 0)::BIGINT AS sum_clicks,
       min(date) AS first_day, max(date) AS last_day,
       (sum(if(floor(date / 7) + 1 BETWEEN week_from AND week_to, sum_click, 0))
            FILTER (week_from IS NOT NULL AND week_to IS NOT NULL))::BIGINT AS planned_clicks
FROM vle NATURAL LEFT JOIN counted_clicks
GROUP BY ALL
