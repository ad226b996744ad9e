-- Uses: submissions, counted_clicks
WITH handed_in AS (
    SELECT id_assessment, id_student, date_submitted, code_module, code_presentation,
           max(score) AS best_score
    FROM submissions WHERE date_submitted IS NOT NULL GROUP BY ALL
)
SELECT handed_in.*, coalesce(sum(sum_click), 0)::BIGINT AS week_clicks,
       count(DISTINCT date) AS active_days
FROM handed_in LEFT JOIN counted_clicks click
  ON click.code_module = handed_in.code_module
 AND click.code_presentation = handed_in.code_presentation
 AND click.id_student = handed_in.id_student
 AND date BETWEEN date_submitted::BIGINT - 6 AND date_submitted
GROUP BY ALL
