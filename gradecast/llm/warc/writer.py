"""Write web pages as WARC 1.1 files."""

import gzip
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    transform,
    when,
)

from gradecast.llm.common.arrays import split_batches_by_size
from gradecast.llm.common.tables import count_by_key, skew_aware_join
from gradecast.runtime import materialize, run_concurrently
from gradecast.sources import folders

MIN_REVISIT_BYTES = 1000
PAGES_PER_FILE = 20_000
PAGE_ID_FIELD = "page-id"
UNFINISHED_MARKER = "_UNFINISHED"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 1024 * 1024


def _format_header(
    first_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    """Format a WARC or HTTP header: the first line, the non-null fields and a blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(capture: Column, record_type: str) -> Column:
    """Derive a deterministic UUID from the capture, so a retried task writes the same ids."""
    digest = sha2(concat(capture, lit(record_type)), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _target_uri(url: Column) -> Column:
    """Escape a URL so that it is safe to use in a header line."""
    escaped = transform(
        split(url, ""),
        lambda char: when(
            char <= " ", format_string("%%%02X", F.ascii(char))
        ).otherwise(char),
    )
    uri = when(url.rlike(r"[\x00-\x20]"), concat_ws("", escaped)).when(url != "", url)
    return coalesce(uri, lit("about:blank"))


def _build_captures(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Build one capture per page, with its payload and, for revisits, the ``original`` capture."""
    payload = coalesce("html", lit("")).cast("binary")
    captures = (
        pages.select(
            "page_id", _target_uri(col("url")).alias("uri"), payload.alias("payload")
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn(
            "capture", md5(concat_ws(" ", lit(date), "page_id", "uri", "content"))
        )
    )
    canonical = F.max(struct("page_id", "capture", "uri")).alias("original")
    eligible = captures.filter(length("payload") >= min_revisit_bytes)
    duplicates = materialize(
        count_by_key(eligible, ["content"], canonical).filter("n_rows > 1")
    )
    original = when(col("original.capture") != col("capture"), col("original"))
    return skew_aware_join(captures, duplicates, ["content"], "left").withColumn(
        "original", original
    )


def _serialize_records(captures: DataFrame, date: str) -> DataFrame:
    """Serialize each capture's ``request``, ``response`` (or revisit) and ``metadata`` records."""
    capture = col("capture")
    uri = col("uri")
    original = col("original")
    is_revisit = original.isNotNull()

    def build_record(
        record_type: str, content_type: str, block: Column, fields: Mapping
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(capture, record_type),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            **fields,
            "Content-Type": content_type,
            "Content-Length": length(block),
        }
        return concat(
            _format_header("WARC/1.1", fields), block, lit(b"\r\n\r\n")
        ).alias(record_type)

    host, path = (
        regexp_extract(uri, "//(?:[^/@]*@)?([^/?#]*)/?([^#]*)", n) for n in (1, 2)
    )
    request = _format_header(
        concat(lit("GET /"), path, lit(" HTTP/1.1")), {"Host": host}
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    response = concat(_format_header("HTTP/1.1 200 OK", http_fields), body)
    page_id = concat(
        lit(f"{PAGE_ID_FIELD}: "), col("page_id").cast("string"), lit("\r\n")
    )
    metadata = coalesce(page_id, lit("")).cast("binary")

    companion_fields = {"WARC-Concurrent-To": _record_id(capture, "response")}
    response_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original["capture"], "response"),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    return captures.select(
        build_record(
            "request", "application/http; msgtype=request", request, companion_fields
        ),
        build_record(
            "response", "application/http; msgtype=response", response, response_fields
        ),
        build_record("metadata", "application/warc-fields", metadata, companion_fields),
    )


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member, and drop the last byte of each capture.

    Spark's text writer appends a separator to every row, so the separator restores that byte. It is
    always zero, because it is the most significant byte of the small metadata record's size.
    """
    compress = partial(gzip.compress, compresslevel=4, mtime=0)
    for batch in split_batches_by_size(batches, "response", _BATCH_BYTES):
        rows = [
            b"".join(map(compress, row))[:-1]
            for row in zip(*batch.to_pydict().values())
        ]
        yield pa.record_batch({"members": pa.array(rows, batch["response"].type)})


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files into a new folder.

    Each row becomes a request, a response whose payload is the UTF-8 html, and a metadata record
    with the id. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id stores the payload, and the others are written as revisits of it.

    Null html is written as empty, and a null or empty url as ``about:blank``. A null id sorts first
    and is omitted. Duplicate rows produce duplicate records with the same ids. Other columns are
    ignored.

    Files are written and named in a hidden staging folder next to the destination, which is then
    renamed into place. That rename is not atomic on object stores, so a marker file blocks readers
    until it completes.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    staging = posixpath.join(posixpath.dirname(folder), f"_staging-{uuid.uuid4().hex}")
    folders.write_marker(spark, f"{staging}/{UNFINISHED_MARKER}")

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = _serialize_records(_build_captures(pages, date, min_revisit_bytes), date)
    rows = records.mapInArrow(_compress_records, "members binary").select(
        col("members").cast("string")
    )
    writer = rows.write.mode("append").option("maxRecordsPerFile", PAGES_PER_FILE)
    writer.text(staging, "none", lineSep="\0")

    def rename_part_file(path: str) -> None:
        folders.rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz")

    part_files = folders.glob_paths(spark, f"{staging}/part-*.txt")
    run_concurrently(spark, *[partial(rename_part_file, path) for path in part_files])
    folders.rename(spark, staging, folder)
    folders.rename(spark, f"{folder}/{UNFINISHED_MARKER}", f"{folder}/_FINISHED")
