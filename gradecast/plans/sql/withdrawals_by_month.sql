-- Uses: horizons
WITH leavers AS (
    SELECT *, if(date_unregistration IS NULL, 'infinity'::DOUBLE,
                 floor(greatest(date_unregistration, 0) / 30) + 1) AS left_in
    FROM student_registration
)
SELECT code_module, code_presentation, months AS month,
       count(*) FILTER (left_in >= months) AS n_at_start,
       count(*) FILTER (left_in = months) AS n_left,
       n_left / nullif(n_at_start, 0) AS leave_rate,
       (n_at_start - n_left) / count(*) AS remaining_share
FROM leavers, horizons
GROUP BY code_module, code_presentation, months
