-- Every cell of a numeric source column.
-- Uses: source_cells
SELECT table_name, column_name, try_cast(cell AS DOUBLE) AS value FROM source_cells WHERE is_numeric
