-- Uses: predict_stored_trees, graded_categories
SELECT importance, months, column_name || '__' || coalesce(value, 'nan') AS group_name,
       count(*) AS n, count(*) FILTER (label = 0) AS n_fail,
       count(*) FILTER (prediction = 0) AS n_flagged, avg((prediction = label)::INT) AS accuracy,
       coalesce(avg(1 - label) FILTER (prediction = 0), 0) AS "precision",
       coalesce(avg(1 - prediction) FILTER (label = 0), 0) AS recall,
       coalesce(avg(1 - prediction) FILTER (label = 1), 0) AS false_alarm_rate
FROM predict_stored_trees NATURAL JOIN graded_categories
WHERE label IS NOT NULL AND column_name != 'final_result'
GROUP BY ALL
