-- Uses: predict_stored_trees, leaf_summary
WITH counts AS (
    SELECT importance, months, leaf_no, count(*) FILTER (label = 0) AS n_fail,
           count(*) FILTER (label = 1) AS n_pass, leaf_summary.fail_share AS stored_share
    FROM leaf_summary LEFT JOIN predict_stored_trees USING (importance, months, leaf_no)
    GROUP BY ALL
), masses AS (
    SELECT *, coalesce(importance * n_fail / nullif(sum(n_fail) OVER tree, 0), 0) AS a,
           coalesce(n_pass / nullif(sum(n_pass) OVER tree, 0), 0) AS b
    FROM counts WINDOW tree AS (PARTITION BY importance, months)
)
SELECT * EXCLUDE (a, b), n_fail / nullif(n_fail + n_pass, 0) AS observed_share,
       a / nullif(a + b, 0) AS weighted_share
FROM masses
