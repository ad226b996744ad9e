-- Uses: predict_stored_trees, contrastive_rules
WITH flagged AS (
    SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation, months) AS n_flagged
    FROM predict_stored_trees WHERE importance = 1 AND prediction = 0
)
SELECT code_module, code_presentation, months, feature, count(*) AS n_students,
       count(*) / any_value(n_flagged) AS share,
       avg(if(value <= low, low - value, value - high)) AS mean_gap,
       row_number() OVER (PARTITION BY code_module, code_presentation, months
                          ORDER BY count(*) DESC, feature)::INT AS place
FROM flagged NATURAL JOIN contrastive_rules
GROUP BY code_module, code_presentation, months, feature
