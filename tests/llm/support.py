"""Test helpers for building small synthetic corpora and checking results."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradecast.runtime import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc document node group words hashes spans start end first kept n_words n_rows salt key "
    "others intact signals n_tokens cluster shard payload content a.b `c` ________key"
).split()


def random_words(count: int, seed: object) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    lengths = rng.choices([2, 3, 3, 5, 6, 7, 9], k=count)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def replace_words(text: str, positions: Iterable[int], seed: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents table from IDs and texts, with some nulls in other columns."""
    document_rows = [
        (
            doc_id,
            text,
            None,
            f"s{doc_id % 3}" if doc_id else None,
            len(text) if text else None,
        )
        for doc_id, text in rows
    ]
    return local_table(spark, document_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *[lit(f"my {name}").alias(name) for name in missing_columns])


def conflicting_columns_preserved(rows: Iterable) -> bool:
    return all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def write_source_tables(source_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


def sorted_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_bucketed_joins(plans: Iterable[str]) -> int:
    """Count the joins that read the bucketed documents with no shuffle between scan and join."""
    pattern = (
        r"ShuffledHashJoin((?:(?!Join|FileScan).)*)FileScan parquet \S*gradecast_by_doc"
    )
    return sum(
        "Exchange" not in fragment
        for fragment in re.findall(pattern, "".join(plans), re.DOTALL)
    )
