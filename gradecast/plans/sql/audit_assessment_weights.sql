SELECT code_module, code_presentation, count(module_presentation_length) > 0 AS listed,
       count(*) FILTER (assessment_type = 'Exam') AS n_exams,
       count(*) FILTER (assessment_type != 'Exam') AS n_coursework,
       coalesce(sum(weight) FILTER (assessment_type = 'Exam'), 0) AS exam_weight,
       coalesce(sum(weight) FILTER (assessment_type != 'Exam'), 0) AS coursework_weight,
       count(id_assessment) FILTER (date IS NULL) AS n_undated,
       count(*) FILTER (weight = 0) AS n_weightless,
       abs(exam_weight - 100) <= 0.001 AND abs(coursework_weight - 100) <= 0.001 AS as_expected
FROM courses NATURAL FULL JOIN assessments
GROUP BY code_module, code_presentation
