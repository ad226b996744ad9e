"""CSV I/O that preserves commas, quotes, line breaks and surrounding whitespace in values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    from_csv,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from gradecast.functions.numbers import nan_to_null
from gradecast.functions.sql import optimization_barrier, quoted
from gradecast.runtime import materialize_lookup, materialize

ROWS_PER_FILE = 5_000_000

DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Higher compression levels take several times as long for little size reduction.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Matches a line that ends inside a quoted field: complete fields, then an unclosed quote.
_QUOTED_START = r'"(?:[^"]++|"")*+'
_UNCLOSED_FIELD = rf'^(?:(?:{_QUOTED_START}"|[^",][^,]*+)?+,)*+{_QUOTED_START}\z'


def export_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), compress: bool = False
) -> None:
    """Write CSV with a header, encoding nested columns as JSON and missing values as empty fields.

    ``compress`` writes ``.csv.gz`` files, for tables that are many times larger as text.
    """
    converted_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            converted_columns[field.name] = to_json(
                quoted(field.name), {"ignoreNullFields": "false"}
            )
        elif isinstance(field.dataType, DoubleType):
            converted_columns[field.name] = nan_to_null(field.name)
    writer = df.withColumns(converted_columns).write.partitionBy(*partition_by)
    if compress:
        writer = writer.options(**_GZIP)
    writer.options(
        **DIALECT, header=True, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def _file_path() -> Column:
    return col("_metadata.file_path")


def _file_modification_time() -> Column:
    return col("_metadata.file_modification_time")


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    line = col("value")
    unclosed_lines = spark.read.text(path).filter(
        line.contains('"') & line.rlike(_UNCLOSED_FIELD)
    )
    return [row[0] for row in unclosed_lines.select(_file_path()).distinct().collect()]


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition through that row.

    ``opens`` is 1 if the text ends inside quotes when it starts outside them. If ``decides`` is
    true, the end state is independent of the start state. Otherwise, starting inside quotes
    inverts the end state.
    """
    n_toggles = col("turns")
    reset_offset = F.max(when(col("decides"), n_toggles - col("opens"))).over(window)
    state = {
        "opens": (n_toggles - zeroifnull(reset_offset)) % 2,
        "decides": reset_offset.isNotNull(),
    }
    return (
        df.withColumn("turns", F.sum("opens").over(window))
        .withColumns(state)
        .drop("turns")
    )


def _read_lines_by_split(
    spark: SparkSession, path: str, files: Sequence[str]
) -> DataFrame:
    """Materialize each ``line`` with record boundaries for both start states of its input split.

    ``readings[0]`` assumes the split starts outside quotes, and ``readings[1]`` inside.
    """
    line = col("value")
    opens, stays_open = (
        text.rlike(_UNCLOSED_FIELD) for text in (line, concat(lit('"'), line))
    )
    lines = spark.read.text(path, lineSep="\n").filter(_file_path().isin(*files))
    lines = lines.select(
        _file_path().alias("file"),
        _file_modification_time().alias("modified"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
        opens.cast("int").alias("opens"),
        (opens == stays_open).alias("decides"),
    )
    window = Window.partitionBy("file", "split").orderBy("place")

    def find_boundaries(starts_in_quotes: int) -> Column:
        ends_record = expr(f"1 - (opens + if(decides, 0, {starts_in_quotes})) % 2")
        begins_record = lag(ends_record, 1, 1 - starts_in_quotes).over(window)
        n_ended = F.sum(ends_record).over(window)
        return struct(
            n_ended.alias("n_ended"),
            (n_ended - ends_record).alias("number"),
            (begins_record + ends_record == 2).alias("is_whole"),
        )

    candidates = array(find_boundaries(0), find_boundaries(1))
    return materialize(
        _accumulate_quote_state(lines, window).withColumn("readings", candidates)
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``begins_inside``) and ``first`` record number."""
    last_line = max_by(struct("opens", "decides", "readings"), "place").alias("last")
    splits = (
        lines.groupBy("file", "split").agg(last_line).select("file", "split", "last.*")
    )
    window = Window.partitionBy("file").orderBy("split")
    n_ended = expr("readings[begins_inside].n_ended")
    record_offset = (F.sum(n_ended).over(window) - n_ended).alias("first")
    return (
        _accumulate_quote_state(splits, window)
        .withColumn("begins_inside", lag("opens", 1, 0).over(window).cast("int"))
        .select("file", "split", "begins_inside", record_offset)
    )


def _read_multiline_records(
    spark: SparkSession, path: str, files: Sequence[str]
) -> DataFrame:
    """Return each record's ``text`` and its zero-based ``number`` within its file.

    Multiline files are still split across tasks. Each split is parsed for both initial quote
    states, and the splits' last lines determine which is correct. Only records that span several
    lines need a second shuffle.
    """
    lines = _read_lines_by_split(spark, path, files)
    numbered = (
        lines.join(
            materialize_lookup(_resolve_split_start_states(lines)), ["file", "split"]
        )
        .withColumn("reading", expr("readings[begins_inside]"))
        .withColumn("number", col("first") + col("reading.number"))
    )
    record_key = ["file", "modified", "number"]
    is_single_line = col("reading.is_whole")
    parts = sort_array(collect_list(struct("split", "place", "line")))["line"]
    reassembled = (
        numbered.filter(~is_single_line)
        .groupBy(record_key)
        .agg(array_join(parts, "\n"))
    )
    records = (
        numbered.filter(is_single_line).select(*record_key, "line").union(reassembled)
    )
    text = regexp_replace("line", r"\r\z", "").alias("text")
    return records.select(*record_key, text).filter("text != ''")


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse `_read_multiline_records` output into fields and ``modified``, validating headers."""
    options = {**DIALECT, "mode": "FAILFAST"}
    header_ddl = ", ".join(f"{quoted(name)} string" for name in schema.names)
    header = from_csv("text", header_ddl, options)
    expected_header = struct(*[lit(name).alias(name) for name in schema.names])
    error_message = format_string(f"The header of %s should be {schema.names}.", "file")
    fields = when(col("number") > 0, from_csv("text", schema.toDDL(), options))
    fields = fields.when(header != expected_header, raise_error(error_message))
    parsed = records.select(optimization_barrier(fields.alias("fields")), "modified")
    return parsed.filter("fields IS NOT NULL").select("fields.*", "modified")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, mtime_column: str | None = None
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema, accepting columns in any order.

    Records may end in any mix of LF and CRLF, and quoted line breaks are preserved. A header that
    does not name exactly the schema's columns is an error, and so is a value that does not match
    its type: nothing is silently converted to null. ``mtime_column`` names an extra column for the
    modification time of each row's source file.

    A quote within an unquoted field, as in ``5" disk``, is a literal character. One scan finds
    the files with quoted line breaks, and only their records are reassembled before parsing.
    """
    header = spark.read.options(**DIALECT, header=True).csv(path).columns
    if sorted(header) != sorted(schema.names):
        raise ValueError(
            f"The header of {path} is {header}, but should be {schema.names}."
        )
    file_schema = StructType([schema[name] for name in header])
    # With enforceSchema off, the task that reads a file also validates that file's header.
    reader = spark.read.options(
        **DIALECT, header=True, enforceSchema=False, mode="FAILFAST"
    )
    multiline_files = _find_multiline_files(spark, path)
    single_line_df = reader.csv(path, file_schema).filter(
        ~_file_path().isin(multiline_files)
    )
    df = single_line_df.select("*", _file_modification_time().alias("modified"))
    if multiline_files:
        df = df.union(
            _parse_records(
                _read_multiline_records(spark, path, multiline_files), file_schema
            )
        )
    extra_columns = [col("modified").alias(mtime_column)] if mtime_column else []
    return df.select(*map(quoted, schema.names), *extra_columns)
