-- Uses: counted_clicks
WITH starts AS (
    SELECT code_module, code_presentation, id_student, date AS first_day
    FROM (SELECT DISTINCT code_module, code_presentation, id_student, date FROM counted_clicks)
    QUALIFY coalesce(date::BIGINT - lag(date) OVER (
        PARTITION BY code_module, code_presentation, id_student ORDER BY date) > 14, true)
)
SELECT starts.*, max(date) AS last_day, count(DISTINCT date) AS active_days,
       sum(sum_click)::BIGINT AS sum_clicks
FROM counted_clicks click ASOF JOIN starts
  ON click.code_module = starts.code_module AND click.code_presentation = starts.code_presentation
 AND click.id_student = starts.id_student AND date >= first_day
GROUP BY ALL
