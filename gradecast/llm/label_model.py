"""Estimate the accuracy of voting rules without ground-truth labels (Dawid and Skene, 1979)."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, posexplode

from gradecast.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_COLLECTED_PATTERNS = 20_000
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7

# Priors, and their weight as a pseudo-count of texts. A rule rarely rejects a good text, but
# detects only some kinds of bad text.
_PRIOR_SHARE_GOOD = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_WEIGHT = 20

VotePattern = tuple[Sequence[int], int]
# Expected number of texts, keyed by (true class, rule, vote).
VoteCounts = Counter[tuple[int, int, int]]


def _smoothed_rate(hits: float, trials: float, prior: float) -> float:
    return (hits + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


@dataclass(frozen=True)
class LabelModel:
    """A model of the fraction of good texts and each rule's accuracy on good and bad texts.

    Assumes that rules make independent errors and that abstentions carry no information.
    """

    share_good: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes_col: str, n_rules: int) -> "LabelModel":
        """Fit the model by expectation-maximisation on an array column with one vote per rule.

        Fitting only needs the frequency of each vote pattern, which Spark counts in one pass. With
        few rules, the counts are small enough to collect to the driver. Otherwise they stay in a
        DataFrame, and Spark computes the same aggregates in each iteration.
        """
        if n_rules < 1:
            raise ValueError("Need at least one rule.")
        patterns_df = materialize(df.groupBy(col(votes_col).alias("votes")).count())
        patterns = sorted(map(tuple, patterns_df.take(MAX_COLLECTED_PATTERNS + 1)))
        fits_on_driver = len(patterns) <= MAX_COLLECTED_PATTERNS
        model = cls(
            _PRIOR_SHARE_GOOD, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
        )
        for _ in range(_MAX_ITERATIONS):
            vote_counts = (
                model._tally(patterns)
                if fits_on_driver
                else model._tally_table(patterns_df)
            )
            previous = model
            model = cls._from_tallies(vote_counts, n_rules)
            if math.dist(previous._parameters(), model._parameters()) < _TOLERANCE:
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text with these votes is good."""
        log_odds = lit(self._prior_log_odds())
        for rule, weights in enumerate(self._vote_weights()):
            weight_by_vote = lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])
            log_odds += weight_by_vote[votes[rule] - BAD]
        return 1 / (1 + exp(-log_odds))

    def _parameters(self) -> tuple[float, ...]:
        return self.share_good, *self.accuracy_on_good, *self.accuracy_on_bad

    def _prior_log_odds(self) -> float:
        return math.log(self.share_good / (1 - self.share_good))

    def _vote_weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules worse than chance get zero weight."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def _tally(self, patterns: Sequence[VotePattern]) -> VoteCounts:
        """Split each pattern's count between good and bad by posterior probability (E-step)."""
        weights = self._vote_weights()
        vote_counts = Counter()
        for votes, count in patterns:
            log_odds = self._prior_log_odds() + sum(
                w[vote] for w, vote in zip(weights, votes)
            )
            n_good = count * (1 + math.tanh(log_odds / 2)) / 2
            for rule, vote in enumerate(votes):
                vote_counts[GOOD, rule, vote] += n_good
                vote_counts[BAD, rule, vote] += count - n_good
        return vote_counts

    def _tally_table(self, patterns: DataFrame) -> VoteCounts:
        expected_good = (col("count") * self.probability(col("votes"))).alias("good")
        exploded = patterns.select("*", expected_good).select(
            "*", posexplode("votes").alias("rule", "vote")
        )
        sums = exploded.groupBy("rule", "vote").sum("good", "count")
        vote_counts = Counter()
        for rule, vote, n_good, count in sums.collect():
            vote_counts[GOOD, rule, vote], vote_counts[BAD, rule, vote] = (
                n_good,
                count - n_good,
            )
        return vote_counts

    @classmethod
    def _from_tallies(cls, vote_counts: VoteCounts, n_rules: int) -> "LabelModel":
        def estimate_accuracies(label: int, prior: float) -> tuple[float, ...]:
            return tuple(
                _smoothed_rate(
                    vote_counts[label, rule, label],
                    vote_counts[label, rule, GOOD] + vote_counts[label, rule, BAD],
                    prior,
                )
                for rule in range(n_rules)
            )

        n_good, n_bad = (
            sum(vote_counts[label, 0, vote] for vote in (GOOD, ABSTAIN, BAD))
            for label in (GOOD, BAD)
        )
        return cls(
            _smoothed_rate(n_good, n_good + n_bad, _PRIOR_SHARE_GOOD),
            estimate_accuracies(GOOD, _PRIOR_ON_GOOD),
            estimate_accuracies(BAD, _PRIOR_ON_BAD),
        )
