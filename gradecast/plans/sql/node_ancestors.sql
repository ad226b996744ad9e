-- One row per node of a stored tree and split above it; height 1 is its parent.
WITH RECURSIVE climb AS (
    SELECT importance, months, node_no AS start_no, 0 AS height, node_no, feature, threshold,
           '' AS side
    FROM stored_trees
    UNION ALL
    SELECT parent.importance, parent.months, start_no, height + 1, parent.node_no, parent.feature,
           parent.threshold, if(parent.left_no = climb.node_no, 'left', 'right')
    FROM climb JOIN stored_trees parent
      ON parent.importance = climb.importance AND parent.months = climb.months
     AND climb.node_no IN (parent.left_no, parent.right_no)
)
FROM climb WHERE height > 0
