-- Uses: extend_features
SELECT * FROM extend_features WHERE average_score IS NOT NULL
