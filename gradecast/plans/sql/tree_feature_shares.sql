-- Uses: node_depths
WITH costs AS (
    SELECT *, 2 * fail_mass * pass_mass / (fail_mass + pass_mass) AS cost FROM node_depths
), gains AS (
    SELECT importance, months, split.feature, count(*) AS n_splits, min(split.depth) AS first_depth,
           sum(split.cost - one.cost - other.cost) AS gain
    FROM costs split JOIN costs one USING (importance, months)
    JOIN costs other USING (importance, months)
    WHERE one.node_no = split.left_no AND other.node_no = split.right_no
    GROUP BY ALL
)
SELECT *, coalesce(gain / nullif(sum(gain) OVER (PARTITION BY importance, months), 0), 0) AS share
FROM gains
