-- The enrolments that are registered, in a listed course.
SELECT *
FROM student_info
JOIN student_registration USING (code_module, code_presentation, id_student)
JOIN courses USING (code_module, code_presentation)
