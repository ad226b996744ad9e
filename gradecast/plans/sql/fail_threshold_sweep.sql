-- Uses: predict_stored_trees, leaf_summary
WITH verdicts AS (
    SELECT importance, months, step::INT AS "percent", label,
           100 * fail_mass >= step * (fail_mass + pass_mass) AS is_flagged
    FROM leaf_summary LEFT JOIN predict_stored_trees USING (importance, months, leaf_no),
         range(10, 100, 10) AS steps(step)
)
SELECT importance, months, "percent", count(label) FILTER (is_flagged) AS n_flagged,
       count(*) FILTER (is_flagged AND label = 0) AS true_fail,
       coalesce(avg(1 - label) FILTER (is_flagged), 0) AS "precision",
       coalesce(avg(is_flagged::INT) FILTER (label = 0), 0) AS recall
FROM verdicts
GROUP BY ALL
