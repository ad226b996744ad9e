"""Recommend changes that would turn a flagged student's prediction into a Pass.

Individual scores and monthly click counts are actionable and can be increased to integer values.
The two means are not directly actionable: they are recomputed from the advised values. A missing
score is treated as submitted, with its mean-imputed value.

A counterfactual *plan*, one value for each numeric feature of the tree, is built for every Pass
leaf. A plan is feasible only if it satisfies all the rules of its leaf, and so would be routed there.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from gradecast.functions.outcomes import FAIL, PASS
from gradecast.models import advice_tasks as tasks
from gradecast.models.tree_structure import LEAF
from gradecast.operators.horizons import tree_columns
from gradecast.schema import CLICK_MONTHS, SCORE_SLOTS, TREE_KEY

# Pickle the task module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tasks)

_FEATURES = tree_columns()
# Clicks have no natural upper bound. A double represents every integer up to this value exactly.
_MAX_CLICKS = 2.0**53


def _build_feature_group(
    members: Sequence[str], mean: str, ceiling: float
) -> tasks.FeatureGroup:
    return tasks.FeatureGroup(
        list(map(_FEATURES.index, members)), _FEATURES.index(mean), ceiling
    )


_SCORE_GROUP = _build_feature_group(SCORE_SLOTS, "average_score", 100.0)
_CLICK_GROUP = _build_feature_group(CLICK_MONTHS, "vle_click_average", _MAX_CLICKS)


def advise(
    routed: DataFrame, rule_table: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Find the most easily reachable Pass leaf for each routed row predicted to fail.

    ``target_no`` is the leaf whose plan has the fewest ``changes``, with ties broken by lowest Fail
    share, then leftmost leaf. It is null, with no changes, if no plan is feasible. Rows are not
    shuffled: the few Pass leaves are sent to every task, which plans a whole batch at once.
    """
    pass_leaves = rule_table.filter(f"prediction = {PASS}").select(
        *LEAF, "fail_share", "rules"
    )
    targets = defaultdict(list)
    for leaf in sorted(
        pass_leaves.collect(), key=lambda leaf: (leaf.fail_share, leaf.leaf_no)
    ):
        targets[leaf.importance, leaf.months].append(leaf)
    adviser = tasks.Adviser(_FEATURES, _SCORE_GROUP, _CLICK_GROUP, targets)

    passthrough = struct(*keep_columns, "leaf_no", "fail_share").alias("kept")
    flagged = routed.join(rule_table.filter(f"prediction = {FAIL}"), LEAF)
    inputs = flagged.select(passthrough, *TREE_KEY, "feature_values", "own_indicator")
    schema = f"{inputs.select('kept').schema.toDDL()}, {tasks.ADVICE_SCHEMA}"
    advice = inputs.mapInArrow(adviser.advise, schema)
    return advice.select("kept.*", "target_no", "target_fail_share", "changes")
