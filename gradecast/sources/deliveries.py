"""Validation, parsing and storage of CSV lines delivered after the initial load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from gradecast.runtime import materialize_lookup, run_concurrently
from gradecast.schema import CSV_NAMES, csv_schema
from gradecast.sources.incremental import AppendTable
from gradecast.sources.outputs import OutputFolder

FEED_SCHEMAS = {
    CSV_NAMES[table]: csv_schema(table)
    for table in (
        "student_info",
        "student_registration",
        "student_assessment",
        "student_vle",
    )
}

IS_SKIPPED = "status IN ('header', 'blank')"
IS_REJECTED = f"status != 'ok' AND NOT {IS_SKIPPED}"

# A field is quoted, with inner quotes doubled, or has neither quotes nor commas. The possessive
# quantifiers keep matching linear and avoid stack overflows on long malformed lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WHOLE_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

_LINE_COLUMNS = (
    "line_id bigint, feed string, file_name string, line_no int, status string"
)


def _split_fields(text: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Spark's CSV parser is too lenient here: it accepts malformed quoting and trims numbers.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD}),"))
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_WHOLE_LINE), transform(raw_fields, unquote)
    )


def _has_bad_number(schema: StructType, sql_type: str) -> str:
    """Return SQL testing whether any non-empty ``sql_type`` field is malformed or out of range."""
    dtypes = [field.dataType.simpleString() for field in schema]
    exprs = [
        f"fields[{index}]" for index, dtype in enumerate(dtypes) if dtype == sql_type
    ]
    pattern = r"\A-?[0-9]+(\.[0-9]+)?\z" if sql_type == "double" else r"\A-?[0-9]+\z"
    in_range = f"coalesce(abs(double(try_cast(text AS {sql_type}))) < double('Infinity'), false)"
    is_invalid = f"text != '' AND NOT (text RLIKE r'{pattern}' AND {in_range})"
    return (
        f"exists(array({', '.join(exprs)}), text -> {is_invalid})" if exprs else "false"
    )


def _field_status_sql(schema: StructType) -> str:
    bad_number_checks = [
        _has_bad_number(schema, dtype) for dtype in ("int", "bigint", "double")
    ]
    missing_key_checks = [
        f"fields[{index}] = ''"
        for index, name in enumerate(schema.names)
        if name.startswith(("code_", "id_"))
    ]
    return f"""CASE
        WHEN NOT array_size(fields) <=> {len(schema)} THEN 'bad_shape'
        WHEN {" OR ".join(bad_number_checks)} THEN 'bad_number'
        WHEN {" OR ".join(missing_key_checks)} THEN 'missing_key'
        ELSE 'ok' END"""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line. Valid lines keep their ``fields``, rejected ones their text.

    The status is the first match among 'unknown_feed', 'header', 'blank', 'bad_shape' (malformed
    quoting or the wrong number of fields), 'bad_number', 'missing_key' and 'ok'.
    """
    feed_cases = [
        f"WHEN '{feed}' THEN {_field_status_sql(s)}" for feed, s in FEED_SCHEMAS.items()
    ]
    status = (
        when(~col("feed").isin(*FEED_SCHEMAS), "unknown_feed")
        .when(expr("line_no = 1"), "header")
        .when(expr("coalesce(line_text, '') = ''"), "blank")
        .otherwise(expr(f"CASE feed {' '.join(feed_cases)} END"))
    )
    return (
        lines.withColumn("fields", _split_fields(col("line_text")))
        .withColumn("status", status)
        .withColumns(
            {
                "fields": expr("if(status = 'ok', fields, NULL)"),
                "line_text": expr(f"if({IS_REJECTED}, line_text, NULL)"),
            }
        )
    )


def _typed_field(feed: str, name: str) -> str:
    schema = FEED_SCHEMAS[feed]
    raw_value = f"nullif(get(fields, {schema.names.index(name)}), '')"
    return f"try_cast({raw_value} AS {schema[name].dataType.simpleString()})"


def common_field(name: str) -> Column:
    """Extract a column shared by all feeds from validated lines. Invalid lines yield null."""
    feed_cases = " ".join(
        f"WHEN '{feed}' THEN {_typed_field(feed, name)}" for feed in FEED_SCHEMAS
    )
    return expr(f"CASE feed {feed_cases} END AS {name}")


def parse_feed_rows(validated: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's valid lines into typed rows, keeping their ``line_id``."""
    columns = [
        f"{_typed_field(feed, name)} AS {name}" for name in FEED_SCHEMAS[feed].names
    ]
    return validated.filter(f"feed = '{feed}' AND status = 'ok'").selectExpr(
        *columns, "line_id"
    )


class DeliveryStore:
    """Storage for deliveries: a ledger of all lines, a typed table per feed, and a quarantine.

    Each batch is parsed once into the ledger, and the other tables are derived from it under the
    same batch number. An interrupted load can therefore resume without the original lines.
    """

    def __init__(
        self, folder: OutputFolder, feeds: Sequence[str] = tuple(FEED_SCHEMAS)
    ):
        def open_table(name: str, schema: StructType | str) -> AppendTable:
            return AppendTable(folder.spark, folder.path_of(name), schema)

        line_id = StructField("line_id", LongType())
        self.ledger = open_table(
            "ledger", f"{_LINE_COLUMNS}, line_text string, fields array<string>"
        )
        self.quarantine = open_table("quarantine", f"{_LINE_COLUMNS}, line_text string")
        self.feeds = {
            feed: open_table(
                f"feeds/{feed}", StructType([*FEED_SCHEMAS[feed], line_id])
            )
            for feed in feeds
        }

    def _distribute(self, batch_id: int) -> None:
        validated = self.ledger.read([batch_id])
        feed_appends = [
            partial(table.append, batch_id, parse_feed_rows(validated, feed))
            for feed, table in self.feeds.items()
        ]
        quarantine_append = partial(
            self.quarantine.append, batch_id, validated.filter(IS_REJECTED)
        )
        run_concurrently(self.ledger.spark, quarantine_append, *feed_appends)

    def load(self, batch_id: int, lines: DataFrame) -> None:
        """Load a batch idempotently. Retrying a batch ID only completes its uncommitted writes."""
        self.ledger.append(batch_id, validate_lines(lines))
        self._distribute(batch_id)

    def load_unseen(self, lines: DataFrame, dedup_key: str) -> list[int]:
        """Load the lines whose ``dedup_key`` is not in the ledger, and return all batch IDs.

        Use ``line_id`` to skip previously loaded lines, or ``file_name`` to skip whole files.
        """
        batch_ids = self.ledger.batches()
        derived_tables = [self.quarantine, *self.feeds.values()]
        completed_ids = set.intersection(
            *(set(table.batches()) for table in derived_tables)
        )
        for batch_id in sorted(set(batch_ids) - completed_ids):
            self._distribute(batch_id)
        if batch_ids:
            seen_keys = materialize_lookup(
                self.ledger.read(batch_ids).select(dedup_key).distinct()
            )
            lines = lines.join(seen_keys, dedup_key, "left_anti")
            if lines.isEmpty():
                return batch_ids
        batch_id = max(batch_ids, default=0) + 1
        self.load(batch_id, lines)
        return [*batch_ids, batch_id]
