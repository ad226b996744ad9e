-- Uses: source_cells
SELECT column_name, cell AS value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell)::INT AS place
FROM source_cells
WHERE cell IS NOT NULL AND column_name IN (
    'activity_type', 'num_of_prev_attempts', 'gender', 'region', 'highest_education',
    'final_result')
GROUP BY column_name, cell
