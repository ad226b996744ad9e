-- Every cell of the seven source tables as text. NaN counts as missing.
WITH cells AS (
    SELECT 'courses' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM courses)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'assessments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM assessments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'vle', * FROM (SELECT COLUMNS(*)::VARCHAR FROM vle)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'student_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM student_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'student_registration', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM student_registration)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'student_assessment', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM student_assessment)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'student_vle', * FROM (SELECT COLUMNS(*)::VARCHAR FROM student_vle)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       regexp_matches(column_name, '^(id_|date|week|is_|sum_)|attempts|credits|length|weight|score')
           AS is_numeric,
       if(is_numeric AND cell IN ('nan', '-nan'), NULL, cell) AS cell
FROM cells
WHERE column_name != 'loaded_at'
