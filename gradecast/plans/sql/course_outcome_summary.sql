-- Uses: extend_features
SELECT code_module, code_presentation, coalesce(final_result, 'unknown') AS final_result,
       count(*) AS n_enrolments, count(average_score) AS n_graded, avg(average_score) AS mean_grade,
       sum(COLUMNS('click'))::BIGINT
FROM extend_features
GROUP BY ALL
