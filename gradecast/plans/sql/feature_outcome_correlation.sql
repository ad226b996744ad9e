-- Uses: tree_input_values
SELECT months, feature, count(*) AS n, avg(value) FILTER (label = 0) AS fail_mean,
       avg(value) FILTER (label = 1) AS pass_mean,
       if(count(DISTINCT value) > 1 AND count(DISTINCT label) > 1, corr(value, label), NULL)
           AS correlation
FROM tree_input_values
WHERE label IS NOT NULL AND NOT starts_with(feature, 'region__')
  AND feature NOT IN ('gender', 'highest_education', 'imd_band', 'age_band', 'disability')
GROUP BY ALL
