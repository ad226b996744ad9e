-- Uses: leaf_summary, leaf_paths
WITH ways AS (
    SELECT importance, months, leaf_no, prediction, node_no, depth - step AS below
    FROM leaf_paths NATURAL JOIN leaf_summary
)
SELECT importance, months, own.leaf_no, own.prediction, other.leaf_no AS foil_no,
       node_no AS fork_no, own.below + other.below + 1 AS distance
FROM ways own JOIN ways other USING (importance, months, node_no)
WHERE own.prediction != other.prediction
QUALIFY row_number() OVER (
    PARTITION BY importance, months, own.leaf_no ORDER BY distance, foil_no) = 1
