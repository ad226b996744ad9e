-- Submissions to known assessments, with their course.
SELECT * REPLACE (if(isnan(score), NULL, score) AS score)
FROM student_assessment JOIN assessments USING (id_assessment)
