-- Uses: leaf_calibration
WITH duels AS (
    SELECT importance, months,
           sum(one.n_fail * other.n_pass * (1 + sign(one.stored_share - other.stored_share)) / 2)
               / nullif(sum(one.n_fail * other.n_pass), 0) AS auc
    FROM leaf_calibration one JOIN leaf_calibration other USING (importance, months)
    GROUP BY ALL
)
SELECT importance, months, sum(n_fail)::BIGINT AS n_fail, sum(n_pass)::BIGINT AS n_pass, auc
FROM leaf_calibration NATURAL JOIN duels
GROUP BY ALL
