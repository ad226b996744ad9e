-- Uses: score_curves
SELECT metric, months, max(value) FILTER (importance = 1) AS importance_1,
       max(value) FILTER (importance = 2) AS importance_2,
       max(value) FILTER (importance = 3) AS importance_3,
       first(importance ORDER BY value DESC, importance) FILTER (importance IN (1, 2, 3))
           AS best_importance
FROM score_curves
GROUP BY ALL
