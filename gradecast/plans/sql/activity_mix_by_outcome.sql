-- Uses: counted_clicks
WITH mix AS (
    SELECT coalesce(final_result, 'unknown') AS final_result, month, activity_type,
           sum(sum_click)::BIGINT AS sum_clicks,
           count(DISTINCT (code_module, code_presentation, id_student)) AS n_enrolments
    FROM counted_clicks NATURAL JOIN student_info GROUP BY ALL
)
SELECT *, sum_clicks / nullif(sum(sum_clicks) OVER (PARTITION BY final_result, month), 0) AS share
FROM mix
