"""Executor-side NumPy code for `gradecast.models.advice`, run on batches of flagged rows.

The observed values and the plans for one leaf are matrices of shape (numeric features, input rows).
NaN marks a feature that is not available at the horizon.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row

ADVICE_SCHEMA = (
    "target_no bigint, target_fail_share double,"
    " changes array<struct<feature: string, value: double, advised: double>>"
)


class FeatureGroup(NamedTuple):
    """Indices of related features and of their mean, and the upper bound on advised values."""

    members: list[int]
    mean: int
    ceiling: float

    def total(self, values: np.ndarray) -> np.ndarray:
        return sum(
            np.where(np.isnan(values[idx]), 0, values[idx]) for idx in self.members
        )


def _next_integer(numbers: np.ndarray) -> np.ndarray:
    return np.floor(np.nan_to_num(numbers)) + 1


def _increase_to_target_mean(
    plans: np.ndarray,
    observed: np.ndarray,
    group: FeatureGroup,
    bounds: np.ndarray,
    months: int,
) -> None:
    """Greedily increase features until the group mean exceeds its lower bound or none has headroom.

    To minimize the number of changes, prefer a feature that has already been increased, then the
    latest one that closes the deficit alone, and otherwise the one with the most headroom.
    """
    (lows, highs), members = bounds, np.array(group.members[::-1])
    max_values = np.floor(np.fmin(highs[members], group.ceiling))
    for _ in range(months):
        deficit = lows[group.mean] * months - group.total(plans)
        active_rows = np.flatnonzero(
            (deficit >= 0) & (max_values > plans[members]).any(axis=0)
        )
        if not len(active_rows):
            return
        cells = np.ix_(members, active_rows)
        values = plans[cells]
        required = _next_integer(values + deficit[active_rows])
        has_headroom = max_values > values
        is_increased = has_headroom & (values > observed[cells])
        is_candidate = np.where(is_increased.any(axis=0), is_increased, has_headroom)
        priority = np.where(required <= max_values, np.inf, max_values - values)
        best = np.where(is_candidate, priority, -np.inf).argmax(axis=0)
        plans[members[best], active_rows] = np.minimum(required, max_values)[
            best, np.arange(len(active_rows))
        ]


@dataclass(frozen=True)
class Adviser:
    """Counterfactual planner. ``targets`` maps each tree to its Pass leaves in preference order."""

    features: Sequence[str]
    scores: FeatureGroup
    clicks: FeatureGroup
    targets: Mapping[tuple[float, int], Sequence[Row]]

    @property
    def _raisable(self) -> list[int]:
        return sorted(self.scores.members + self.clicks.members)

    def _plans(
        self, observed: np.ndarray, rules: Sequence[Row], months: int
    ) -> np.ndarray:
        bounds = np.full((2, len(observed), 1), np.nan)
        for rule in rules:
            if rule.slot:
                bounds[:, rule.slot - 1, 0] = rule.low, rule.high
        plans = observed.copy()
        actionable = observed[self._raisable]
        lows = bounds[0, self._raisable]
        plans[self._raisable] = np.where(
            actionable <= lows, _next_integer(lows), actionable
        )
        for group in (self.scores, self.clicks):
            _increase_to_target_mean(plans, observed, group, bounds, months)
            plans[group.mean] = group.total(plans) / months
        return plans

    def _stand(
        self,
        plans: np.ndarray,
        observed: np.ndarray,
        indicators: pa.Array,
        rules: Sequence[Row],
    ) -> np.ndarray:
        max_scores = np.fmax(observed[self.scores.members], self.scores.ceiling)
        is_feasible = ~(plans[self.scores.members] > max_scores).any(axis=0)
        for rule in rules:
            if rule.slot:
                values = plans[rule.slot - 1]
            else:
                values = np.asarray(pc.equal(indicators, rule.feature).fill_null(False))
            if rule.low is not None:
                is_feasible &= values > rule.low
            if rule.high is not None:
                is_feasible &= values <= rule.high
        return is_feasible

    def _changes(self, plans: np.ndarray, observed: np.ndarray) -> pa.Array:
        is_changed = (plans > observed)[self._raisable]
        rows, positions = np.nonzero(is_changed.T)
        indices = np.array(self._raisable)[positions]
        fields = (
            pa.array(self.features).take(indices),
            observed[indices, rows],
            plans[indices, rows],
        )
        changes = pa.StructArray.from_arrays(fields, ["feature", "value", "advised"])
        return pa.ListArray.from_arrays(
            np.append(0, is_changed.sum(axis=0).cumsum()), changes
        )

    def advise(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each row's ``kept`` columns and its feasible plan with the fewest changes."""
        for batch in batches:
            values = batch["feature_values"].flatten().to_numpy(zero_copy_only=False)
            values = values.reshape(len(batch), len(self.features)).T
            importances, horizons = (
                np.asarray(batch[name]) for name in ("importance", "months")
            )
            best_plans = values.copy()
            min_changes = np.full(len(batch), np.inf)
            target_no = np.zeros(len(batch), np.int64)
            fail_share = np.zeros(len(batch))
            for (importance, months), targets in self.targets.items():
                rows = np.flatnonzero(
                    (importances == importance) & (horizons == months)
                )
                observed = values.take(rows, axis=1)
                indicators = batch["own_indicator"].take(rows)
                for target in targets:
                    plans = self._plans(observed, target.rules, months)
                    n_changes = (plans > observed)[self._raisable].sum(axis=0)
                    is_feasible = self._stand(plans, observed, indicators, target.rules)
                    is_better = is_feasible & (n_changes < min_changes[rows])
                    improved = rows[is_better]
                    best_plans[:, improved], min_changes[improved] = (
                        plans[:, is_better],
                        n_changes[is_better],
                    )
                    target_no[improved], fail_share[improved] = (
                        target.leaf_no,
                        target.fail_share,
                    )
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "target_no": pa.array(target_no, mask=np.isinf(min_changes)),
                    "target_fail_share": pa.array(
                        fail_share, mask=np.isinf(min_changes)
                    ),
                    "changes": self._changes(best_plans, values),
                }
            )
