-- One row per graded enrolment and encoded column, nulls included.
-- Uses: graded_features
SELECT code_module, code_presentation, id_student, unnest(range(7)) AS column_no,
       unnest(['gender', 'region', 'highest_education', 'imd_band', 'age_band', 'disability',
               'final_result']) AS column_name,
       unnest([gender, region, highest_education, imd_band, age_band, disability,
               final_result]) AS value
FROM graded_features
