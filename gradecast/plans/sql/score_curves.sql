-- Uses: score_stored_trees
WITH points AS (
    SELECT importance, months, metric, value
    FROM score_stored_trees UNPIVOT (value FOR metric IN (accuracy, "precision", recall))
)
SELECT *
FROM points NATURAL LEFT JOIN (
    SELECT importance, months + 1 AS months, metric, value AS previous_value FROM points)
