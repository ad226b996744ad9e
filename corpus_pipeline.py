"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source directory. All stages
except the last preserve their input columns, regardless of column names. Every stage accepts nulls
and empty tables; each operator documents how it handles them.
"""

from pyspark.sql import DataFrame, SparkSession

from gradecast.llm.common.tables import stored
from gradecast.llm.decontamination import drop_contaminated
from gradecast.llm.jobs import pack_documents, read_corpus_table
from gradecast.llm.line_dedup import drop_repeated_lines
from gradecast.llm.near_dedup import drop_near_duplicates
from gradecast.llm.packing import BY_SHARE, SourceLimit
from gradecast.llm.quality import drop_low_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen sequences of lines and drop any documents this leaves empty."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row by id in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    max_per_source: SourceLimit = BY_SHARE,
) -> DataFrame:
    """Pack every row into a training sequence. Null or empty text yields only the end token."""
    return pack_documents(docs, max_per_source=max_per_source, cluster=None)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, **options: dict) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next.

    Options are keyed by stage name, e.g. ``packing={"max_per_source": 2}``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_stage = stored(
        lambda input_df, stage, **kwargs: stage(spark, input_df, sf_dir, **kwargs)
    )
    for name, stage in STAGES:
        docs = run_stage(docs, stage, **options.get(name, {}))
    return docs
