-- One row per graded enrolment and indicator.
-- Uses: graded_categories, category_vocabulary
SELECT code_module, code_presentation, id_student, indicator_index, indicator_name,
       (own.value IS NOT DISTINCT FROM known.value)::INT AS flag
FROM graded_categories own JOIN category_vocabulary known USING (column_name)
