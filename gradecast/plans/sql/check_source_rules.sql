WITH verdicts AS (
    SELECT 'student_info' AS table_name,
           unnest(['unknown_course', 'unregistered', 'bad_result']) AS rule_name,
           unnest([courses.code_module IS NULL, student_registration.id_student IS NULL,
                   coalesce(final_result, '') NOT IN ('Fail', 'Withdrawn', 'Pass', 'Distinction')
                  ]) AS is_broken
    FROM student_info NATURAL LEFT JOIN courses NATURAL LEFT JOIN student_registration
    UNION ALL
    SELECT 'student_registration', unnest(['no_info', 'left_before_joining', 'left_not_withdrawn']),
           unnest([student_info.id_student IS NULL, date_unregistration < date_registration,
                   date_unregistration IS NOT NULL AND final_result != 'Withdrawn'])
    FROM student_registration NATURAL LEFT JOIN student_info
    UNION ALL
    SELECT 'student_assessment', unnest(['unknown_assessment', 'bad_score', 'repeated_submission']),
           unnest([weight IS NULL, NOT isnan(score) AND (score < 0 OR score > 100), copies > 1])
    FROM (SELECT *, count(*) OVER (PARTITION BY id_assessment, id_student) AS copies
          FROM student_assessment) NATURAL LEFT JOIN assessments
    UNION ALL
    SELECT 'student_vle', unnest(['unknown_site', 'unknown_enrolment', 'incomplete_click']),
           unnest([vle.id_site IS NULL, student_info.id_student IS NULL,
                   date IS NULL OR sum_click IS NULL])
    FROM student_vle NATURAL LEFT JOIN vle NATURAL LEFT JOIN student_info
)
SELECT rule_name, table_name, count(*) AS n_rows, count(*) FILTER (is_broken) AS n_broken
FROM verdicts
GROUP BY ALL
