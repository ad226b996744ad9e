-- Uses: rules_below_splits
SELECT * EXCLUDE (fork_no) FROM rules_below_splits WHERE fork_no = 0
