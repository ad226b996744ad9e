-- Uses: build_tree_inputs
WITH sizes AS (
    SELECT label, count(*) AS m, sum(count(*)) OVER () AS n, (n + 9) // 10 AS places
    FROM build_tree_inputs WHERE months = 1 AND label IS NOT NULL GROUP BY label
), training AS (
    SELECT label, m - places * m // n - (
        row_number() OVER (ORDER BY places * m % n DESC, label)
            <= places - sum(places * m // n) OVER ())::INT AS n_rows
    FROM sizes
)
SELECT importance, label, n_rows::BIGINT AS n_rows,
       sum(n_rows) OVER w / (count(*) OVER w * n_rows) * if(label = 0, importance, 1) AS weight
FROM training, (VALUES (1), (2), (3)) AS importances(importance)
WHERE n_rows > 0
WINDOW w AS (PARTITION BY importance)
