"""Replace detected PII mentions in document text with surrogate values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gradecast.llm.common import spans
from gradecast.llm.common.documents import select_keyed_texts, with_findings
from gradecast.llm.common.tables import count_by_key, skew_aware_join, stored
from gradecast.llm.pii.detection import find_mentions
from gradecast.llm.pii.names import find_names
from gradecast.llm.pii.shapes import match_mention_format
from gradecast.llm.pii.surrogates import assign_surrogates
from gradecast.runtime import materialize


def _derive_key(entities: DataFrame) -> bytes:
    """Derive a key by hashing all entities, so reproducing it requires knowing every entity."""
    hashes = [bit_xor(xxhash64(lit(salt), "kind", "entity")) for salt in range(4)]
    return repr(tuple(entities.agg(*hashes).first())).encode()


@stored
def find_replacements(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Return one row per affected ``doc`` with its ``edits`` sorted by position.

    Each edit has 0-based character offsets ``start`` and ``end``, a ``replacement`` and a ``kind``.
    Intermediate tables containing raw PII are deleted before this function returns.
    """
    texts = select_keyed_texts(docs)
    names = find_names(texts)
    mentions = materialize(find_mentions(texts, names))
    name_attrs = names.groupBy(lit("name").alias("kind"), "entity").agg(
        F.min("role").alias("role"), F.min("gender").alias("gender")
    )
    entities = count_by_key(mentions, ["kind", "entity"]).join(
        name_attrs, ["kind", "entity"], "left"
    )
    entities = materialize(entities)
    surrogates = materialize(assign_surrogates(entities, key or _derive_key(entities)))
    edit = struct(
        "start",
        (col("start") + length("mention")).alias("end"),
        match_mention_format(col("mention"), col("kind"), col("surrogate")).alias(
            "replacement"
        ),
        coalesce("role", "kind").alias("kind"),
    )
    edits = skew_aware_join(mentions, surrogates, ["kind", "entity"]).select(
        "doc", edit.alias("edit")
    )
    return edits.groupBy("doc").agg(sort_array(collect_list("edit")).alias("edits"))


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted edits, indexing a character array because `substring` would rescan the text."""

    def rebuild_text(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return concat_ws(
                "", transform(spans.position_range(start, end), lambda i: chars[i])
            )

        starts = array_prepend(edits["end"], 0)
        unchanged = zip_with(
            starts, array_append(edits["start"], size(chars)), slice_text
        )
        parts = zip_with(
            unchanged, edits["replacement"], lambda a, b: concat_ws("", a, b)
        )
        return concat_ws("", parts)

    return when(size(edits) > 0, spans.let(split(text, ""), rebuild_text)).otherwise(
        text
    )


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII and secrets in ``text`` with surrogate values.

    Covers names, email and IP addresses, phone, card and social security numbers, passwords and
    access keys. Surrogates preserve the entity's kind, format and script, and a name's gender when
    known. The mapping from entities to surrogates is one-to-one and consistent across documents.
    All other text is unchanged, and null text stays null. Each text is scanned without chunking
    and must fit in memory as a character array.

    See `gradecast.llm.pii.names` for name detection. It misses lowercase names and single-word
    names without a title, and misclassifies some place and product names as person names.

    Surrogates depend on ``key`` and are stable across runs with the same key, unless candidates
    collide. If no key is given, one is derived from all detected entities, which is secure only if
    there are too many to guess. Keep event logs private: query plans expose the key's hash, which
    is as sensitive as the key itself.

    Adds the ``edits`` column from `find_replacements`, which contains no raw PII.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        edits = coalesce(findings["edits"], array())
        return {"text": _apply_edits(col("text"), edits), "edits": edits}

    return with_findings(docs, find_replacements(docs, key), build_output_columns)
