-- Uses: node_ancestors
SELECT *, (SELECT count(*) FROM node_ancestors above
           WHERE above.importance = node.importance AND above.months = node.months
             AND above.start_no = node.node_no)::INT AS depth
FROM stored_trees node
