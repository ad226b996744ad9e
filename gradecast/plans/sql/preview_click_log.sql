SELECT row_number() OVER (
           ORDER BY loaded_at, code_module, code_presentation, id_student, id_site, date, sum_click
       )::INT AS place, *
FROM student_vle
QUALIFY place <= 5
