-- For each leaf, the merged rules from its fork down to its foil.
-- Uses: nearest_foils, rules_below_splits
SELECT importance, months, nearest_foils.leaf_no, foil_no, feature, low, high, sign, wording
FROM nearest_foils JOIN rules_below_splits USING (importance, months, fork_no)
WHERE rules_below_splits.leaf_no = foil_no
