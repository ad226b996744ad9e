"""Assemble related WARC records into captures, across archive files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    lit,
    sha1,
    sort_array,
    struct,
    when,
)

from gradecast.llm.common.tables import count_by_key, skew_aware_join
from gradecast.runtime import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def _link_companions_to_captures(
    companions: DataFrame, captures: DataFrame
) -> DataFrame:
    """Map each companion's ``record_id`` to the ``capture_id`` of every capture it belongs to.

    Crawlers differ in which record carries WARC-Concurrent-To, so links are treated as undirected.
    A companion with no direct link to a capture inherits the captures of its linked companions.
    """
    link_columns = ["record_id", explode("concurrent_to").alias("other_id")]
    directed_links = companions.select(*link_columns).union(
        captures.select(*link_columns)
    )
    links = directed_links.union(directed_links.select("other_id", "record_id"))

    capture_ids = captures.select(col("record_id").alias("other_id"))
    direct = materialize(links.join(capture_ids, "other_id", "left_semi"))
    unmatched = materialize(links.join(direct, "record_id", "left_anti"))
    next_hops = direct.select(
        col("record_id").alias("other_id"), col("other_id").alias("target")
    )
    # The join key can be skewed: any number of companions may link to the same one.
    lookup = materialize(
        count_by_key(unmatched, ["other_id"]).join(next_hops, "other_id").distinct()
    )
    indirect = skew_aware_join(unmatched, lookup, ["other_id"]).filter(
        "record_id != target"
    )
    resolved = direct.select("record_id", "other_id").union(
        indirect.select("record_id", "target")
    )
    return resolved.toDF("record_id", "capture_id").distinct()


def assemble_captures(records: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Group the output of `read_records` into one nested row per response, revisit or resource.

    Each row has ``capture_id``, the record itself as the ``response`` struct, and sorted
    ``requests`` and ``metadata`` arrays of the records linked to it by WARC-Concurrent-To. A record
    that belongs to several captures appears in each. An orphaned record gets its own row, with a
    null response. Duplicate responses produce duplicate rows, but the arrays are deduplicated.
    Records without an id are identified by a content hash. Other record types, such as warcinfo,
    are dropped.

    If ``with_payloads`` is false, response payloads are null and are neither stored nor shuffled.
    """
    record_type = col("record_type")
    content_id = format_string("<urn:sha1:%s>", sha1(concat("header", "payload_sha1")))
    payload = when(
        record_type.isin(*COMPANION_TYPES) | lit(with_payloads), col("payload")
    )
    records = materialize(
        records.withColumns(
            {"record_id": coalesce("record_id", content_id), "payload": payload}
        )
    )
    captures = records.filter(record_type.isin(*CAPTURE_TYPES))
    companions = records.filter(record_type.isin(*COMPANION_TYPES))

    record = col("record")
    aggregations = [
        sort_array(
            collect_list(when(record["record_type"] == type_name, record))
        ).alias(name)
        for type_name, name in zip(COMPANION_TYPES, ("requests", "metadata"))
    ]
    companions_by_capture = (
        companions.groupBy("record_id")
        .agg(F.min(struct(*records.columns)).alias("record"))
        .join(_link_companions_to_captures(companions, captures), "record_id", "left")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(*aggregations)
    )
    responses = captures.select("record_id", struct("*")).toDF("capture_id", "response")
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("requests", "metadata")
    }
    return responses.join(companions_by_capture, "capture_id", "full").withColumns(
        non_null_arrays
    )


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the capture referenced by ``refers_to``.

    ``captures`` must be a materialized table with ``capture_id`` and ``refers_to``. The struct is
    null if the capture is not a revisit or its original is missing. The join handles skew, since
    any fraction of the captures may revisit the same original.
    """
    # Non-revisits join on their own id, because null keys would all land in one partition.
    keyed = captures.withColumn("sought_id", coalesce("refers_to", "capture_id"))
    revisits = keyed.filter(col("refers_to").isNotNull())
    candidates = captures.select("capture_id", struct(*columns)).toDF(
        "sought_id", "found"
    )
    originals = count_by_key(revisits, ["sought_id"]).join(candidates, "sought_id")
    originals = materialize(originals.dropDuplicates(["sought_id"]))
    joined = skew_aware_join(keyed, originals, ["sought_id"], "left")
    original = when(col("refers_to").isNotNull(), col("found"))
    return joined.withColumn("original", original).drop("sought_id", "found")
