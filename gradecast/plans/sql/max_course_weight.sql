-- Uses: prepare_enrolments
SELECT code_module, code_presentation,
       greatest(max(list_sum([entry.weight FOR entry IN assessments])), 0) AS max_weight,
       count(*) AS n_enrolments
FROM prepare_enrolments
GROUP BY ALL
