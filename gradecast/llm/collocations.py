"""Mine collocations: phrases of strongly associated words, such as names and fixed expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, expr, row_number, struct

from gradecast.llm.common.tables import skew_aware_join, stored
from gradecast.llm.phrase_counts import frequent_phrases
from gradecast.runtime import materialize
from gradecast.session import settings

MIN_COUNT = 30
MAX_WORDS = 4
MAX_PHRASES_PER_LANGUAGE = 2000
SUBSUMPTION_PERCENT = 80
SCORE_SCALE = 1_000_000


def _as_decimal(column: str) -> Column:
    """Cast a count to decimal so that products can exceed 64 bits without overflow."""
    return col(column).cast("decimal(20, 0)")


def _with_min_split_score(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the lowest two-way split ``score`` and that split's part counts, ``l`` and ``r``."""
    splits = candidates.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    for side, count_sql in {"l": "k", "r": "k - n_words"}.items():
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"frequency AS {side}"
        )
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {count_sql})")
        )
        splits = materialize(
            skew_aware_join(splits, part_counts, ["lang", "part"]).drop("part")
        )
    score = call_function(
        "div", _as_decimal("a") * (2 * SCORE_SCALE), _as_decimal("l") + _as_decimal("r")
    )
    min_split = F.min(struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "cut.*")
    )


def _max_extension_counts(candidates: DataFrame) -> DataFrame:
    """Return the highest count of any longer candidate containing each phrase, as ``longer``.

    Checking one-word extensions is enough, since adding words cannot increase a phrase's frequency.
    """
    parts = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    return (
        candidates.filter("n_words > 2")
        .selectExpr("lang", f"explode(array({parts})) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )


@stored
def score_phrases(
    counts: DataFrame, subsuming_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score every multi-word phrase in the output of `frequent_phrases`.

    ``a`` is the phrase count and ``n`` is the total word count for its language. For a two-way
    split with part counts ``l`` and ``r``, ``score`` is the Dice coefficient 2a / (l + r) in
    integer millionths. The lowest-scoring split is used, with ties going to the earliest. A phrase
    is dropped if a longer phrase containing it has at least ``subsuming_percent`` of its count,
    even if that longer phrase is also dropped.
    """
    candidates = counts.filter("n_words > 1").withColumnRenamed("frequency", "a")
    is_subsumed = _as_decimal("longer") * 100 >= _as_decimal("a") * subsuming_percent
    scored = materialize(
        _with_min_split_score(candidates, counts)
        .join(_max_extension_counts(candidates), ["lang", "phrase"], "left")
        .filter(col("longer").isNull() | ~is_subsumed)
    )
    totals = materialize(
        counts.filter("n_words = 0").selectExpr("lang", "frequency AS n")
    )
    return skew_aware_join(scored, totals, ["lang"]).select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


@stored
def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_language: int = MAX_PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Return the top `score_phrases` rows for each ``lang`` in ``docs``, with a 1-based ``rank``.

    Ties are broken by descending count, then by phrase in byte order. Languages with no frequent
    phrases produce no rows. See `frequent_phrases` for how unusual and long texts are counted.
    """
    scored = score_phrases(frequent_phrases(docs, min_count, max_words))
    window = Window.partitionBy("lang").orderBy(desc("score"), desc("a"), "phrase")
    top_k = scored.withColumn("rank", row_number().over(window)).filter(
        f"rank <= {per_language}"
    )
    # Apply the limit before the shuffle so that no single task receives all phrases of a language.
    group_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(per_language)
    }
    with settings(docs.sparkSession, group_limit_conf):
        return materialize(
            top_k.select("lang", col("rank").cast("long"), *scored.columns[1:])
        )
