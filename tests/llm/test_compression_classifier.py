import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql.functions import col, expr, lit

from gradecast.llm import jobs
from gradecast.llm.compression_classifier import (
    FOLDS,
    CompressionClassifier,
    fit_logistic_curve,
    split_blocks,
)
from gradecast.runtime import local_table
from tests.llm.support import (
    sorted_rows,
    create_documents_df,
    random_text,
    write_source_tables,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(n_words: int, seed: object) -> str:
    """Generate synthetic spam text."""
    return random_text(n_words, seed).upper().replace(" ", "$$$ BUY NOW!!! ")


def make_plain_text(n_words: int, seed: object) -> str:
    return random_text(n_words, seed).replace(" ", " and then the ")


def scores(model: CompressionClassifier, spark, texts: list) -> list[float]:
    scored = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored.collect())]


def test_held_out_scores_are_accurate_and_calibrated(spark, large):
    actual = jobs.quality_scores(spark, large).toPandas()
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in actual.doc_id
    ]
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.5)).all()
    )
    test_set = actual[actual.held_out].merge(
        pq.read_table(f"{large}/labels.parquet").to_pandas()
    )
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() > 0.95
    bin_errors = (
        (test_set.score - test_set.quality)
        .groupby((test_set.score * 10).astype(int))
        .sum()
    )
    assert bin_errors.abs().sum() / len(test_set) < 0.03


def test_held_out_labels_do_not_affect_scores(spark, medium, tmp_path):
    docs, labels = (
        jobs.read_corpus_table(spark, medium, name) for name in ("documents", "labels")
    )
    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    flipped_folder = write_source_tables(
        tmp_path,
        documents=docs.drop("lang", "source").repartition(5),
        labels=labels.withColumn("quality", flipped),
    )
    baseline, actual = (
        jobs.quality_scores(spark, folder).collect()
        for folder in (medium, flipped_folder)
    )
    assert sorted_rows(baseline) == sorted_rows(actual)


def test_model_fits_on_bounded_sample_of_dirty_data_and_round_trips(spark, tmp_path):
    rows = [
        (n, make_spam_text(60, n) if n % 4 == 0 else make_plain_text(60, n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n, _ in rows]
    rows += [
        rows[1],
        (None, make_spam_text(9, 0)),
        (300, None),
        (301, ""),
        (302, "x"),
        (303, "y"),
    ]
    labels += [
        labels[2],
        (None, 1),
        (300, 0),
        (301, 1),
        (302, None),
        (303, 0),
        (303, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    labels = local_table(spark, labels, LABELS_SCHEMA)
    model = CompressionClassifier.fit(
        docs, with_conflicting_columns(labels), max_examples=30, max_blocks=100
    )
    model.to_table(spark).write.parquet(f"{tmp_path}/model")
    assert (
        CompressionClassifier.from_table(spark.read.parquet(f"{tmp_path}/model"))
        == model
    )

    spam_with_plain_prefix = (
        f"{make_plain_text(2000, 'start')} {make_spam_text(100_000, 'rest')}"
    )
    texts = [
        make_plain_text(40, "new"),
        make_spam_text(40, "new"),
        spam_with_plain_prefix,
        None,
        "",
    ]
    plain_score, spam_score, mixed_score, null_score, empty_score = scores(
        model, spark, texts
    )
    assert (
        plain_score > 0.9
        and spam_score < 0.2
        and mixed_score < 0.2
        and 0 < null_score == empty_score < 1
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.6, 0.9)]
)
def test_too_few_labels_to_build_dictionaries(spark, labels, low, high):
    texts = ["one text", "another text", None]
    docs = create_documents_df(spark, enumerate(texts))
    model = CompressionClassifier.fit(docs, local_table(spark, labels, LABELS_SCHEMA))
    assert all(low <= score <= high for score in scores(model, spark, texts))


def test_margin_is_compressed_size_difference_per_byte(spark):
    text = make_plain_text(300, 1).encode()
    dictionaries = [make_spam_text(300, 2).encode(), make_plain_text(300, 3).encode()]
    blocks = split_blocks(text)
    assert (
        b"".join(blocks) == text
        and 250 > min(map(len, blocks)) >= max(map(len, blocks)) - 1
    )
    compressors = [
        zstandard.ZstdCompressor(3, zstandard.ZstdCompressionDict(data))
        for data in dictionaries
    ]
    spam_size, plain_size = (
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    )
    margin = CompressionClassifier([dictionaries] * FOLDS, 0.0, 0.0, 1.0).margin(
        lit(text.decode())
    )
    assert (
        spark.range(1).select(margin).first()[0]
        == (spam_size - plain_size) / (len(text) + 32)
        > 0
    )


def test_logistic_fit_recovers_known_coefficients_from_weighted_examples():
    rng = np.random.default_rng(4)
    margins = rng.normal(0, 0.1, 40_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-1 - 20 * margins))
    sample_mask = ~labels | (np.arange(len(labels)) % 4 == 0)
    coefficients = fit_logistic_curve(
        margins[sample_mask],
        labels[sample_mask],
        np.where(labels, 4.0, 1.0)[sample_mask],
    )
    assert coefficients == pytest.approx((1, 20), rel=0.06)
