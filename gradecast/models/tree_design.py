"""Feature configuration and hyperparameters for a grid of decision trees."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    lit,
    raise_error,
    when,
)

from gradecast.functions.outcomes import OUTCOMES
from gradecast.functions.sql import text_literal
from gradecast.models.tree_structure import MAX_DEPTH
from gradecast.operators.encoding import (
    MISSING_CATEGORY,
    Vocabulary,
    indicator_name,
    indicator_prefix,
)
from gradecast.operators.horizons import tree_columns
from gradecast.schema import HORIZONS


@dataclass(frozen=True)
class TreeDesign:
    """The features and hyperparameters shared by training, scoring and explanation.

    ``columns_at`` returns a horizon's numeric feature columns; a shorter horizon's list must be a
    prefix of a longer one's. Horizons are 1-based. The string column ``category`` is one-hot
    encoded. ``masses`` names the node table's weighted count column for each label, from label 0.
    Training starts with the ``first_categories`` most frequent values and adds any that improve a
    split.
    """

    columns_at: Callable[[int], list[str]] = tree_columns
    category: str = "region"
    max_depth: int = MAX_DEPTH
    min_rows_to_split: int = 50
    max_bins: int = 256
    seed: int = 43
    n_horizons: int = len(HORIZONS)
    masses: tuple[str, ...] = ("fail_mass", "pass_mass")
    first_categories: int = 128

    @property
    def horizons(self) -> range:
        return range(1, self.n_horizons + 1)

    @property
    def columns(self) -> list[str]:
        return self.columns_at(self.n_horizons)

    def values(self) -> Column:
        """Return the numeric features as a single array column."""
        return expr(f"array({', '.join(f'double({name})' for name in self.columns)})")

    def indicators(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the vocabulary entries used as one-hot features.

        A literal `MISSING_CATEGORY` value is excluded because its feature name would collide with
        the one for missing values.
        """
        vocabulary_df = vocabulary.only([self.category]).to_table()
        return vocabulary_df.filter(~col("value").eqNullSafe(MISSING_CATEGORY))

    def own_indicator(self) -> Column:
        """Return the name of each row's active one-hot feature."""
        value = col(self.category)
        name = indicator_name(lit(self.category), value)
        return when(~value.eqNullSafe(MISSING_CATEGORY), name)

    def slot(self, feature: Column) -> Column:
        """Return the named feature's 1-based index in `values`, or 0 for a one-hot feature."""
        feature_names = expr(f"array({', '.join(map(text_literal, self.columns))})")
        index = array_position(feature_names, feature).cast("int")
        is_known = (index > 0) | feature.startswith(indicator_prefix(self.category))
        error = raise_error(
            concat(lit("A tree splits on the unknown feature "), feature)
        )
        return when(is_known, index).otherwise(error)


STANDARD_TREES = TreeDesign()
OUTCOME_TREES = TreeDesign(masses=tuple(f"mass_of_{name.lower()}" for name in OUTCOMES))
