-- Uses: predict_stored_trees
SELECT * EXCLUDE (importance, label) FROM predict_stored_trees WHERE importance = 1
