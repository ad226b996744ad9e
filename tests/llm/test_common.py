import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from gradecast.llm.common import anchors, spans
from gradecast.llm.common.arrays import flat_bytes
from gradecast.llm.common.components import connected_components, update_components
from gradecast.llm.common.tables import count_by_key, skew_aware_join, stored
from gradecast.runtime import local_table, materialize
from gradecast.session import settings
from gradecast.sources import folders
from tests.llm import brute_force
from tests.llm.support import sorted_rows


def test_merge_and_complement_spans(spark):
    cases = [[], [(0, 10)], [(4, 6), (1, 3), (3, 4)], [(1, 9), (2, 3), (5, 6)]]
    cases.append([(0, 2), (3, 5)] * 2)
    rows = [([{"start": start, "end": end} for start, end in case],) for case in cases]
    merged = local_table(spark, rows, f"given {spans.SPANS_TYPE}").select(
        spans.merge(col("given"))
    )
    runs = col("runs")
    actual = (
        merged.toDF("runs")
        .select(runs, spans.complement_spans(runs, lit(10)))
        .collect()
    )
    assert [[list(map(tuple, span_list)) for span_list in row] for row in actual] == [
        [[], [(0, 10)]],
        [[(0, 10)], []],
        [[(1, 6)], [(0, 1), (6, 10)]],
        [[(1, 9)], [(0, 1), (9, 10)]],
        [[(0, 2), (3, 5)], [(2, 3), (5, 10)]],
    ]


def test_components_match_union_find(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:]))
    edges += [(500, leaf) for leaf in range(450, 550)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        local_table(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (node, root) for node, root in expected.items() if node != root
    )

    initial_edges, new_edges = (
        local_table(spark, edges[offset::2], "a long, b long") for offset in (0, 1)
    )
    assert sorted_rows(
        update_components(connected_components(initial_edges), new_edges).collect()
    ) == sorted_rows(actual)


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, as_if_large):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 1600, 1, 16).withColumn("key", key)
    lookup_df = materialize(
        count_by_key(skewed_df, ["key"], F.max("id").alias("last")).filter("key < 9")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], "left").withColumn(
            "task", spark_partition_id()
        )
        actual = joined_df.collect()
    assert sorted_rows((row.id, row.last) for row in actual) == sorted_rows(
        (n, 1598 if n % 2 == 0 else n if n < 9 else None) for n in range(1600)
    )
    assert len({row.task for row in actual if row.key == 0}) > 1


def test_stored_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @stored
    def double_ids(df):
        intermediate_files.extend((intermediate_df := materialize(df)).inputFiles())
        return intermediate_df.select(col("id") * 2).toDF("id")

    assert sorted_rows(double_ids(spark.range(3)).collect()) == [(0,), (2,), (4,)]
    assert intermediate_files and not any(
        folders.exists(spark, path) for path in intermediate_files
    )


@given(
    st.lists(st.text("ab", max_size=60), max_size=4),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_anchor_runs_cover_each_window_once_and_detect_all_repeats(
    texts, window, ngram_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_BLOCK", 17)
        patch.setattr(anchors, "MAX_RUN", 6)
        data, offsets = flat_bytes(pa.array(texts, pa.string()))
        runs = anchors.find_anchor_runs(data, offsets, window, min(ngram_size, window))

    positions, runs_by_content = [], {}
    for run_id, (row, start, end) in enumerate(zip(runs.row, runs.start, runs.end)):
        for pos in range(start, end):
            positions.append((row, pos))
            runs_by_content.setdefault(texts[row][pos : pos + window], []).append(
                run_id
            )
    counts = [len(text) - window + 1 for text in texts]
    assert positions == [
        (row, pos) for row, count in enumerate(counts) for pos in range(count)
    ]
    for run_ids in runs_by_content.values():
        assert len(np.unique(runs.anchor[run_ids])) == 1
        assert all(
            runs.periodic[run_id] for run_id in run_ids if run_ids.count(run_id) > 1
        )
