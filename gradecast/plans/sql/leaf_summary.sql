-- Uses: node_depths
SELECT importance, months, node_no AS leaf_no, depth, (fail_mass < pass_mass)::INT AS prediction,
       fail_mass, pass_mass, fail_mass / (fail_mass + pass_mass) AS fail_share,
       2 * fail_share * (1 - fail_share) AS impurity
FROM node_depths
WHERE left_no = -1
