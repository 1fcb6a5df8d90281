"""Tests that pages and WARC records round-trip through the archive byte for byte."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tableferry.llm import archive, queries
from tableferry.llm.archive import archive_pages, archive_records, read_archive
from tableferry.llm.warc import (
    get_header_field,
    read_warc_files,
    split_records,
    write_warc_files,
)
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    make_row_counts,
    make_df,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

# Synthetic payload that looks like the end of one record and the start of another.
WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nRefers-To-Page-ID: 99\r\n\r\n"
)

PAGES = [
    (5, "https://example.org/b", "<p>same</p>"),
    (3, "https://example.org/a", "<p>same</p>"),
    (None, "https://example.org/c", "<p>same</p>"),
    (7, None, None),
    (8, "https://example.org/\r\nPage-ID: 1", ""),
    (9, "https://example.org/decoy", WARC_LIKE_PAYLOAD),
    (9, "https://example.org/decoy", WARC_LIKE_PAYLOAD),
    (10, "https://example.org/long", "云杉" * 500_000),
]


def make_pages_df(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", *rows).repartition(3)
    return df.withColumns(dict.fromkeys(["address", "payload", "size", "page"], lit(0)))


def make_external_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_report_matches_python_reference(spark, corpus_dir, corpus_column):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(corpus_column("pages", "html").items()):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))

    assert collect_row_counts(
        queries.warc_round_trip(spark, corpus_dir)
    ) == make_row_counts(*expected)


def test_report_matches_sql_on_edge_case_pages(spark, tmp_path):
    pages_with_id_df = make_pages_df(spark, PAGES).filter("page_id IS NOT NULL")
    pq.write_table(pages_with_id_df.toArrow(), tmp_path / "pages.parquet")

    report_df = queries.warc_round_trip(spark, str(tmp_path))

    assert_matches_sql(report_df, str(tmp_path), queries.ARCHIVED_PAGES_SQL)


def test_duplicate_payloads_are_stored_once_and_revisits_refer_to_first_page(
    spark, tmp_path
):
    archive_pages(make_pages_df(spark, PAGES), str(tmp_path), NOON)

    fields = ("Page-ID", "WARC-Type", "Refers-To-Page-ID")
    actual_df = read_archive(spark, str(tmp_path)).select(
        *(get_header_field(col("record"), name).alias(name) for name in fields),
        col("payload").cast("string"),
    )
    assert collect_row_counts(actual_df) == make_row_counts(
        ("3", "response", None, "<p>same</p>"),
        ("5", "revisit", "3", "<p>same</p>"),
        (None, "revisit", "3", "<p>same</p>"),
        ("7", "response", None, ""),
        ("8", "revisit", "7", ""),
        *[("9", "response", None, WARC_LIKE_PAYLOAD)] * 2,
        ("10", "response", None, PAGES[-1][2]),
    )
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 4


def test_warc_files_round_trip_and_small_payloads_are_never_revisits(spark, tmp_path):
    archive_pages(
        make_pages_df(spark, PAGES), str(tmp_path / "a"), NOON, min_revisit_bytes=1
    )
    records_df = read_archive(spark, str(tmp_path / "a"))

    write_warc_files(records_df, str(tmp_path / "files"), records_per_file=3)

    files = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "files").glob("part-*.gz")
    ]
    parsed = [record for file in files for record in split_records(io.BytesIO(file))]
    reassembled = ((header + body + b"\r\n\r\n",) for header, body in parsed)
    assert make_row_counts(*reassembled) == collect_row_counts(records_df, "record")
    assert [body for header, body in parsed if b"WARC-Type: revisit" in header] == [
        b"",
        b"",
    ]


def test_external_records_are_reconstructed_exactly(spark, tmp_path):
    headers = (
        b"Content-Type: application/http;msgtype=response\r\nX-Folded: a\r\n b\r\n"
    )
    records = [
        make_external_record(b"warc-type: warcinfo\r\n", b""),
        make_external_record(headers, b"HTTP/1.0 200 OK\nDate: 1\n\n\xff\x00\xfe"),
        make_external_record(
            headers, b"HTTP/1.1 200 OK\r\nDate: 2\r\n\r\n\xff\x00\xfe"
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )

    archive_records(read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "a"))

    restored_df = read_archive(spark, str(tmp_path / "a"))
    assert collect_row_counts(restored_df, "record") == make_row_counts(
        *((record,) for record in records * 2)
    )
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 2


@pytest.mark.parametrize("damage", [slice(1, None), slice(-5), slice(12)], ids=str)
def test_corrupt_file_is_rejected(damage):
    with pytest.raises(ValueError, match="a record"):
        list(split_records(io.BytesIO(make_external_record(b"", b"payload")[damage])))


def test_read_fails_on_tampered_payload(spark, tmp_path):
    archive_pages(make_pages_df(spark, PAGES[:1]), str(tmp_path / "a"), NOON)
    tampered_frame = lit(zstandard.compress(b"<p>other</p>"))
    for name in ("heads", "payloads"):
        df = spark.read.parquet(str(tmp_path / "a" / name))
        df = df.withColumn("frame", tampered_frame) if name == "payloads" else df
        df.write.parquet(str(tmp_path / "b" / name))

    with pytest.raises(PySparkException, match="altered payload"):
        read_archive(spark, str(tmp_path / "b")).collect()


def test_write_fails_on_digest_collision(spark, tmp_path):
    with mock.patch.object(archive, "_address", lambda _: lit(b"\1")):
        with pytest.raises(ValueError, match="different payloads"):
            archive_pages(make_pages_df(spark, PAGES[:4]), str(tmp_path), NOON)

    assert not (tmp_path / "heads").exists()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path), NOON)

    assert read_archive(spark, str(tmp_path)).isEmpty()
