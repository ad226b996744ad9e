-- Uses: source_cells
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(nullif(cell, '')) AS n_null,
       count(DISTINCT nullif(cell, '')) AS n_distinct,
       if(is_numeric, NULL, coalesce(sum(length(cell)), 0))::BIGINT AS total_chars,
       min(if(is_numeric, try_cast(cell AS DOUBLE), NULL)) AS min_value,
       max(if(is_numeric, try_cast(cell AS DOUBLE), NULL)) AS max_value
FROM source_cells
GROUP BY table_name, column_name, is_numeric
