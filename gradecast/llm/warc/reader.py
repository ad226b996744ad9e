"""Read records from WARC files."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
)

from gradecast.llm.common.arrays import split_batches_by_size
from gradecast.llm.warc.writer import UNFINISHED_MARKER
from gradecast.sources import folders

_DELIMITER = "\nWARC/"
_BATCH_BYTES = 4 * 1024 * 1024
_MAX_HEADER_BYTES = 1024 * 1024
# Spark cannot hold a larger value, so there is no point buffering a longer block.
_MAX_BLOCK_BYTES = 2**31
_RECORD_TERMINATOR = b"\r\n\r\n"

_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_HEADER = re.compile(_VERSION.pattern + rb"((?:[^\r\n]++\r\n)*+)\r\n")
_TYPE = re.compile(rb"^warc-type:", re.IGNORECASE | re.MULTILINE)
_DIGEST = re.compile(
    rb"^warc-(block|payload)-digest:\s*sha1:(\w+)", re.IGNORECASE | re.MULTILINE
)
_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_IS_HTTP = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "damaged": pa.bool_(),
    }
)


def _split_message(header: bytes, block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP header (None for non-HTTP blocks) and payload."""
    if _IS_HTTP.search(header):
        http_header, _, payload = block.partition(_RECORD_TERMINATOR)
        return http_header, payload
    return None, block


def _digests_match(header: bytes, block: bytes) -> bool:
    for scope, expected in _DIGEST.findall(header):
        content = (
            block if scope.lower() == b"block" else _split_message(header, block)[1]
        )
        digest = hashlib.sha1(content).digest()
        if expected.upper() not in (base64.b16encode(digest), base64.b32encode(digest)):
            return False
    return True


def _parse_first_record(
    buffer: bytearray, at_eof: bool
) -> tuple[bytes, bytes, bool, int] | None:
    """Parse the first record in the buffer into ``(header, block, damaged, next_offset)``.

    Returns None if there is no record, or if more input is needed to find its end.
    """
    if not (header := _HEADER.search(buffer)):
        return None
    fields, start = header[1], header.end()
    # A truncated header runs into the next record's header.
    if (next_header := _VERSION.search(fields)) and _TYPE.search(
        fields, next_header.end()
    ):
        return (
            fields[: next_header.start()],
            b"",
            True,
            header.start(1) + next_header.start(),
        )

    length = _LENGTH.search(fields)
    if length and int(length[1]) < _MAX_BLOCK_BYTES:
        end = start + int(length[1])
        expected = _RECORD_TERMINATOR + b"WARC/"
        lookahead = buffer[end : end + len(expected)]
        if len(lookahead) < len(expected) and not at_eof:
            return None
        block = bytes(buffer[start:end])
        # A record inside a block is either archived content or a sign that the block was truncated.
        if lookahead.startswith(_RECORD_TERMINATOR) and (
            not _VERSION.search(buffer, start, end + len(_RECORD_TERMINATOR))
            or (expected.startswith(lookahead) and _digests_match(fields, block))
        ):
            return fields, block, False, end
    else:
        end = len(buffer)

    next_record = _VERSION.search(buffer, start)
    if not next_record and not at_eof:
        return None
    end = min(end, next_record.start() if next_record else len(buffer))
    return fields, bytes(buffer[start:end]), True, end


def _iter_records(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes, bool]]:
    """Yield ``(header, block, damaged)`` for each record in a file."""
    buffer = bytearray()

    def drain_buffer(at_eof: bool) -> Iterator[tuple[bytes, bytes, bool]]:
        while parsed := _parse_first_record(buffer, at_eof):
            *record, end = parsed
            del buffer[:end]
            yield tuple(record)
        if not _HEADER.search(buffer):
            del buffer[:-_MAX_HEADER_BYTES]

    for index, chunk in enumerate(chunks):
        buffer += _DELIMITER.encode() + chunk if index else chunk
        yield from drain_buffer(at_eof=False)
    yield from drain_buffer(at_eof=True)


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in split_batches_by_size(batches, "content", _BATCH_BYTES)
        for chunk in zip(*batch.to_pydict().values())
    )
    rows, n_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for header, block, damaged in _iter_records(map(itemgetter(1), file_chunks)):
            raw_http_header, payload = _split_message(header, block)
            http_header = (
                None
                if raw_http_header is None
                else raw_http_header.decode(errors="replace")
            )
            rows.append(
                (file, header.decode(errors="replace"), http_header, payload, damaged)
            )
            n_bytes += len(header) + len(block)
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)
                rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``file`` into one partition as ordered ``content`` chunks, split on `_DELIMITER`.

    Spark's text reader never splits a compressed file. Input splits of an uncompressed file may
    start mid-record, so its chunks are put back in order by a sort, which can spill to disk.
    """

    def read_chunks(pattern: str, *extra_columns: Column) -> DataFrame:
        chunks = spark.read.text(path, lineSep=_DELIMITER, pathGlobFilter=pattern)
        file = col("_metadata.file_path")
        content = col("value").cast("binary")
        return chunks.select(
            file.alias("file"), content.alias("content"), *extra_columns
        )

    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    uncompressed = (
        read_chunks("*.warc", sort_key)
        .repartition("file")
        .sortWithinPartitions("file", "place")
    )
    return read_chunks("*.warc.gz").union(uncompressed.drop("place"))


def field_values(header: Column, name: str) -> Column:
    """Extract all values of a field from ``Name: value`` lines. The name is case-insensitive."""
    return regexp_extract_all(
        header, lit(rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*[^\s])"), 1
    )


def field_value(header: Column, name: str) -> Column:
    """Return the first of `field_values`, or null if there is none."""
    return get(field_values(header, name), 0)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at ``path`` into one row per record.

    ``header`` is the WARC header as text, and its main fields are also extracted into columns.
    ``payload`` is the undecoded block, excluding the ``http_header`` if it is an HTTP message.
    ``payload_bytes`` and the hex ``payload_sha1`` are computed, not taken from the header.

    A record with no length, or with no terminator at the declared length, is flagged as ``damaged``
    and returned with the bytes before the next record. No later record is lost. A block may embed
    complete records from another archive; this is distinguished from truncation by the bytes after
    the block, and by its SHA-1 digest if it has one. Bytes between records are skipped.

    Files are streamed, so only one record has to fit in memory. A corrupt gzip stream fails the
    job, as does a folder that `write_archives` left incomplete.
    """
    if folders.glob_paths(spark, f"{path}/{UNFINISHED_MARKER}"):
        raise OSError(
            f"The archives in {path} are incomplete: their writer was stopped."
        )
    schema = "file string, header string, http_header string, payload binary, damaged boolean"
    records = _read_file_chunks(spark, path).mapInArrow(_split_records, schema)
    header = col("header")
    return records.withColumn(
        "header", regexp_replace(header, r"\r\n[ \t]+", " ")
    ).select(
        lower(field_value(header, "WARC-Type")).alias("record_type"),
        field_value(header, "WARC-Record-ID").alias("record_id"),
        field_values(header, "WARC-Concurrent-To").alias("concurrent_to"),
        field_value(header, "WARC-Refers-To").alias("refers_to"),
        field_value(header, "WARC-Target-URI").alias("target_uri"),
        field_value(header, "WARC-Date").try_cast("timestamp").alias("date"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_sha1"),
        "*",
    )
