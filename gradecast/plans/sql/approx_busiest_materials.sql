SELECT id_site, activity_type, n_rows
FROM (SELECT id_site, count(*) AS n_rows FROM student_vle GROUP BY ALL)
LEFT JOIN vle USING (id_site)
WHERE n_rows * 500 >= (SELECT count(*) FROM student_vle)
