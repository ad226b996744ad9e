-- Uses: leaf_summary, node_ancestors
SELECT importance, months, leaf_no, depth - height + 1 AS step, node_no, feature, threshold, side
FROM leaf_summary JOIN node_ancestors USING (importance, months)
WHERE start_no = leaf_no
