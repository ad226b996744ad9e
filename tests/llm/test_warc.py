"""All pages and archives in these tests, including the malformed ones, are synthetic."""

import gzip
import hashlib
import random
import re
import zlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from gradecast.llm import jobs
from gradecast.llm.warc import assemble_captures, read_records, reader, write_archives
from gradecast.runtime import local_table
from gradecast.session import settings
from gradecast.sources import folders
from tests.llm import brute_force
from tests.llm.support import (
    sorted_rows,
    executed_plan,
    random_text,
    write_source_tables,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def build_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"\r\n\r\n".join([header, block, b""])


def gzip_members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_pages_round_trip_with_duplicates_as_revisits_of_last_copy(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    nested_records = (
        "\n" + build_warc_record("response", "inner", block=b"abc").decode() * 2
    )
    # (page_id, url, html, page_id of the expected revisit target)
    cases = [
        (1, "http://a.example/", large_html, 30),
        (30, "http://b.example/", large_html, None),
        (4, None, large_html, 30),
        (4, None, large_html, 30),
        (None, "", large_html, 30),
        (5, "http://a.example/\r\nWARC-Type: metadata", small_html, None),
        (6, "not a url", small_html, None),
        (7, "http://a.example/null", None, None),
        (8, "http://a.example/empty", "", None),
        (9, "http://a.example/nested", nested_records, None),
        (10, "http://a.example/bytes", "﻿\0\r\n\r\n😀\r", None),
        (11, "http://a.example/long", random_text(1_000_000, "long"), None),
    ]
    pages = with_conflicting_columns(
        local_table(spark, [case[:3] for case in cases], PAGES_SCHEMA).repartition(3)
    )
    actual = jobs.archived_pages(
        spark, write_source_tables(tmp_path, pages=pages)
    ).collect()
    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(expected)
    rows_by_id = {row.page_id: row for row in actual}
    assert rows_by_id[5].target_uri == "http://a.example/%0D%0AWARC-Type:%20metadata"
    assert rows_by_id[9].request_line == "GET /nested HTTP/1.1"


def test_report_matches_brute_force(spark, tmp_path, medium, as_if_large):
    rng = random.Random(8)
    sample = pq.read_table(f"{medium}/pages.parquet")["html"].to_pylist()
    boundary_cases = ["x" * 999, "x" * 1000, "é" * 499 + "x", "é" * 500, "", None]
    htmls = [*sample, *rng.choices(sample, k=200), *boundary_cases * 3]
    htmls += [random_text(400, "common")] * (len(htmls) // 2)
    rows = list(zip(rng.sample(range(-1000, 10**12), len(htmls)), htmls))
    pages = local_table(
        spark, [(n, f"http://a.example/{n}", html) for n, html in rows], PAGES_SCHEMA
    )
    report_df = jobs.archived_pages(
        spark, write_source_tables(tmp_path, pages=pages.repartition(3))
    )
    assert sorted_rows(row[:5] for row in report_df.collect()) == sorted_rows(
        brute_force.archived_pages(rows)
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path, as_if_large):
    rows = [
        (n, f"https://user@site.example:81/p?n={n}#top", "<p>é</p>") for n in range(9)
    ]
    capture_time = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    write_archives(
        local_table(spark, rows, PAGES_SCHEMA),
        f"{tmp_path}/out",
        capture_time,
        min_revisit_bytes=5,
    )
    files = (tmp_path / "out").glob("*.warc.gz")
    members = [member for file in files for member in gzip_members(file.read_bytes())]
    assert len(members) == 27
    for member in members:
        header, _, rest = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T07:08:09Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(rest) - 4))
        assert rest.endswith(b"\r\n\r\n")

    captures = assemble_captures(read_records(spark, f"{tmp_path}/out")).collect()
    [original] = [row for row in captures if row.response.record_type == "response"]
    assert original.response.payload == "<p>é</p>".encode()
    assert (
        original.requests[0].http_header
        == "GET /p?n=8 HTTP/1.1\r\nHost: site.example:81"
    )
    assert original.metadata[0].payload == b"page-id: 8\r\n"
    assert [row.response.refers_to for row in captures if row != original] == [
        original.capture_id
    ] * 8


def test_captures_are_assembled_across_files_and_link_directions(spark, tmp_path):
    plain_records = [
        build_warc_record("warcinfo", "info"),
        build_warc_record("request", "q1", "r1"),
        build_warc_record("request", "q2"),
        build_warc_record("metadata", "m2", "q2"),
        b"stray bytes\r\n",
        build_warc_record("response", "r3", block=b"\xff\x00"),
        build_warc_record("request", "lost", "nowhere"),
    ]
    gzip_records = [
        build_warc_record("response", "r1"),
        build_warc_record("revisit", "r2", "q2"),
        build_warc_record("request", "q1", "r1"),
        build_warc_record("metadata", "both", "r1", "r2"),
        build_warc_record("resource", "cut", block=b"0123456789")[:-9],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    actual = [
        (
            row.capture_id,
            row.response and (row.response.payload, row.response.damaged),
            [record.record_id for record in row.requests],
            [record.record_id for record in row.metadata],
        )
        for row in assemble_captures(read_records(spark, str(tmp_path))).collect()
    ]
    assert sorted(actual) == [
        ("<cut>", (b"01234", True), [], []),
        ("<lost>", None, ["<lost>"], []),
        ("<r1>", (b"", False), ["<q1>"], ["<both>"]),
        ("<r2>", (b"", False), ["<q2>"], ["<both>", "<m2>"]),
        ("<r3>", (b"\xff\x00", False), [], []),
    ]


def test_join_is_salted_when_many_records_link_to_one_request(
    spark, tmp_path, as_if_large
):
    metadata_ids = [f"m{index:02}" for index in range(20)]
    records = [
        build_warc_record("response", "r1"),
        build_warc_record("response", "r2", "q"),
    ]
    records += [
        build_warc_record("request", "q", "r1", "r2"),
        *(build_warc_record("metadata", record_id, "q") for record_id in metadata_ids),
    ]
    for part in range(3):
        (tmp_path / f"{part}.warc").write_bytes(b"".join(records[part::3]))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    assert "n_salts" in executed_plan(captures)
    actual = captures.select("capture_id", "metadata.record_id").collect()
    assert sorted_rows(actual) == [
        (capture_id, [f"<{record_id}>" for record_id in metadata_ids])
        for capture_id in ("<r1>", "<r2>")
    ]


@pytest.mark.parametrize("split_bytes", [3, 7, 100])
def test_uncompressed_files_are_splittable_at_any_offset(spark, tmp_path, split_bytes):
    nested_records = b"\n" + build_warc_record("response", "inner", block=b"abc") * 2
    blocks = [
        b"\xff\x00\r",
        nested_records,
        b"",
        b"\nWARC/\nWARC/\n\nWAR",
        b"end\nWARC/",
    ]
    expected = []
    for file_stem, file_blocks in [("a", blocks), ("b", blocks[::-2])]:
        id_block_pairs = [
            (f"{file_stem}{index}", block) for index, block in enumerate(file_blocks)
        ]
        records = [
            build_warc_record("resource", record_id, block=block)
            for record_id, block in id_block_pairs
        ]
        (tmp_path / f"{file_stem}.warc").write_bytes(b"".join(records))
        expected += [
            (f"<{record_id}>", block, False) for record_id, block in id_block_pairs
        ]
    (tmp_path / "empty.warc").touch()

    size_limit_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.sources.binaryFile.maxLength",
    ]
    with settings(spark, dict.fromkeys(size_limit_keys, str(split_bytes))):
        records_df = read_records(spark, str(tmp_path)).select(
            "record_id", "payload", "damaged"
        )
        assert sorted_rows(records_df.collect()) == sorted_rows(expected)


def parse_record_frames(data: bytes) -> dict[bytes, tuple[bytes, bool]]:
    records = reader._iter_records(data.split(b"\nWARC/"))
    return {
        b"".join(re.findall(b"<(.*)>", header)): tuple(rest)
        for header, *rest in records
    }


def test_truncation_at_any_offset_preserves_later_records():
    blocks = {
        b"a": random_text(90, "a").encode(),
        b"b": b"head\r\n\r\nbody",
        b"c": b"",
        b"d": b"x" * 600,
    }
    first_record, *later_records = (
        build_warc_record("resource", record_id.decode(), block=block)
        for record_id, block in blocks.items()
    )
    digest = hashlib.sha1(blocks[b"a"]).hexdigest().encode()
    first_record = first_record.replace(
        b"Content-", b"WARC-Block-Digest: sha1:%s\r\nContent-" % digest
    )
    block_start = first_record.index(blocks[b"a"])
    for offset in range(len(first_record) + 1):
        frames = parse_record_frames(b"".join([first_record[:offset], *later_records]))
        assert all(
            frames[record_id] == (blocks[record_id], False)
            for record_id in (b"b", b"c", b"d")
        ), offset
        if offset >= block_start:
            assert frames[b"a"] == (
                blocks[b"a"][: offset - block_start],
                offset < len(first_record),
            ), offset


@pytest.mark.parametrize(
    "length, block", [(b"2", b"ab"), (b"9" * 15, None), (b"?", None)]
)
def test_invalid_content_length_does_not_affect_other_records(length, block):
    malformed_record = build_warc_record("resource", "a", block=b"abcde").replace(
        b"Length: 5", b"Length: " + length
    )
    frames = parse_record_frames(
        malformed_record + build_warc_record("resource", "b", block=b"fine")
    )
    assert frames == {b"a": (block or b"abcde\r\n\r\n", True), b"b": (b"fine", False)}


def test_record_truncated_mid_file_is_flagged_as_damaged(spark, tmp_path):
    a, b, c = (
        build_warc_record("response", record_id, block=record_id.encode() * 99)
        for record_id in "abc"
    )
    (tmp_path / "plain.warc").write_bytes(a[:-60] + b + c)
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [a[:-60], b, c]))
    )
    records_df = read_records(spark, str(tmp_path)).select(
        "record_id", "payload_bytes", "damaged"
    )
    expected = [("<a>", 43, True), ("<b>", 99, False), ("<c>", 99, False)]
    assert sorted_rows(records_df.collect()) == sorted_rows(expected * 2)


@pytest.mark.parametrize("stop_at", [".txt", "_UNFINISHED"])
def test_reader_rejects_output_of_interrupted_write(
    spark, tmp_path, monkeypatch, stop_at
):
    original_rename = folders.rename

    def failing_rename(spark, path, new_path):
        if path.endswith(stop_at) and "part-00000" not in path:
            raise InterruptedError
        original_rename(spark, path, new_path)

    monkeypatch.setattr(folders, "rename", failing_rename)
    pages = local_table(
        spark, [(n, "http://a.example/", "x") for n in range(9)], PAGES_SCHEMA
    )
    with pytest.raises(InterruptedError):
        write_archives(pages.repartition(3), f"{tmp_path}/out")
    [partial_output_dir] = tmp_path.iterdir()
    assert (partial_output_dir.name == "out") == (stop_at == "_UNFINISHED")
    with pytest.raises(OSError, match="incomplete"):
        read_records(spark, str(partial_output_dir))
