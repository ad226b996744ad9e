-- Uses: judged_lines
SELECT line_id, feed, status,
       if(status = 'ok', fields[if(feed = 'studentAssessment', 2, 3)], NULL)::BIGINT AS id_student
FROM judged_lines
