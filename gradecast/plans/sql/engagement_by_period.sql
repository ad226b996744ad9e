-- Uses: counted_clicks, submissions
WITH clicked AS (
    SELECT code_module, code_presentation, id_student, greatest(date, 0) // 7 + 1 AS period,
           sum(sum_click)::BIGINT AS clicks, count(DISTINCT date) AS active_days
    FROM counted_clicks GROUP BY ALL
), handed_in AS (
    SELECT code_module, code_presentation, id_student,
           greatest(date_submitted, 0) // 7 + 1 AS period, count(*) AS n_submitted,
           avg(score) AS mean_score
    FROM submissions WHERE date_submitted IS NOT NULL GROUP BY ALL
), activity AS (
    SELECT code_module, code_presentation, id_student, period::INT AS period,
           coalesce(clicks, 0) AS clicks, coalesce(active_days, 0) AS active_days,
           coalesce(n_submitted, 0) AS n_submitted, mean_score,
           sum(coalesce(clicks, 0)) OVER (
               PARTITION BY code_module, code_presentation, id_student ORDER BY period
           )::BIGINT AS clicks_so_far
    FROM (FROM student_info, range(1, 31) AS periods(period))
    NATURAL LEFT JOIN clicked NATURAL LEFT JOIN handed_in
)
SELECT *, (rank() OVER (peers ORDER BY clicks_so_far) - 1) / count(*) OVER peers AS share_below
FROM activity WINDOW peers AS (PARTITION BY code_module, code_presentation, period)
