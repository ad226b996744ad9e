-- For each leaf and split above it, the merged rules from that split down to the leaf.
-- Uses: leaf_paths
WITH merged AS (
    SELECT importance, months, leaf_no, fork.node_no AS fork_no, below.feature,
           max(below.threshold) FILTER (below.side = 'right') AS low,
           min(below.threshold) FILTER (below.side = 'left') AS high
    FROM leaf_paths fork JOIN leaf_paths below USING (importance, months, leaf_no)
    WHERE below.step >= fork.step
    GROUP BY ALL
)
SELECT *,
       CASE WHEN low IS NULL THEN 'at_most' WHEN high IS NULL THEN 'larger'
            ELSE 'between' END AS sign,
       CASE WHEN low IS NULL THEN printf('smaller or equal to %.1f', high)
            WHEN high IS NULL THEN printf('larger than %.1f', low)
            ELSE printf('between %.1f and %.1f', low, high) END AS wording
FROM merged
