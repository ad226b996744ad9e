-- Uses: outcome_features
WITH training AS (
    SELECT cohort.code_presentation, past.outcome AS candidate, feature, value
    FROM (SELECT DISTINCT code_presentation FROM outcome_features) cohort
    JOIN outcome_features past ON past.code_presentation < cohort.code_presentation
), sizes AS (
    SELECT code_presentation, candidate, count(*) // 28 AS n,
           sum(count(*) // 28) OVER (PARTITION BY code_presentation)::BIGINT AS n_train
    FROM training GROUP BY code_presentation, candidate
), widths AS (
    SELECT code_presentation, feature, max(value) + 1 AS k FROM training GROUP BY ALL
), matches AS (
    SELECT code_presentation, candidate, feature, value, count(*) AS m FROM training GROUP BY ALL
), scores AS (
    SELECT code_module, code_presentation, id_student, outcome, n_train, candidate,
           ln(any_value(n / n_train)) + sum(ln((coalesce(m, 0) + 1) / (n + k))) AS score
    FROM outcome_features NATURAL JOIN sizes NATURAL JOIN widths NATURAL LEFT JOIN matches
    GROUP BY ALL
), predictions AS (
    SELECT code_module, code_presentation, id_student, outcome, n_train,
           first(candidate ORDER BY round(score, 9) DESC, candidate) AS prediction
    FROM scores GROUP BY ALL
)
SELECT code_presentation, n_train, count(*) AS n_test,
       avg((prediction = outcome)::INT) AS accuracy,
       avg((prediction != outcome)::INT) AS error_rate,
       avg((prediction // 2 = outcome // 2)::INT) AS pass_fail_accuracy
FROM predictions
GROUP BY ALL
