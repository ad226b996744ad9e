-- The click rows that count: dated, and on a site of their own course.
SELECT code_module, code_presentation, id_student, id_site, date, activity_type,
       coalesce(sum_click, 0) AS sum_click, loaded_at,
       (floor(greatest(date, 0) / 30) + 1)::INT AS month
FROM student_vle JOIN vle USING (code_module, code_presentation, id_site)
WHERE date IS NOT NULL
