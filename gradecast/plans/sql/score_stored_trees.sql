-- Uses: predict_stored_trees
SELECT importance, months, count(label) AS n,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_fail,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_fail,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_pass,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_pass,
       coalesce(avg((prediction = label)::INT), 0) AS accuracy,
       coalesce(avg((prediction != label)::INT), 0) AS error_rate,
       coalesce(avg(1 - label) FILTER (prediction = 0), 0) AS "precision",
       coalesce(avg(1 - prediction) FILTER (label = 0), 0) AS recall
FROM (SELECT DISTINCT importance, months FROM stored_trees) NATURAL LEFT JOIN predict_stored_trees
GROUP BY ALL
