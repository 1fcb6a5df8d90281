"""A content-addressed web archive that deduplicates payloads and rebuilds records with a join.

An archive is a directory with two Parquet tables. `payloads` stores each distinct payload,
compressed and keyed by its SHA-256 `address`. `heads` stores each record's exact header bytes and
payload address. `heads` is written last, so its presence marks the archive as complete.
"""

from __future__ import annotations

from datetime import UTC, datetime

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tableferry.llm.columns import compress_zstd, make_elementwise_udf, sanitize_text
from tableferry.llm.warc import RECORD_END, build_header_block, sha1_base32
from tableferry.scratch import ScratchDir

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    content_column: str = "html",
) -> None:
    """Write a WARC record for each page to a new archive at `path`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest
    ID becomes a `response` record and the rest become `revisit` records that refer to it. Smaller
    payloads always produce responses, but are still deduplicated in storage. Record types are
    determined from digests alone, so only distinct payloads are shuffled.

    Null content is treated as an empty payload. A null or empty URL is written as `about:blank`,
    and line breaks in URLs are percent-encoded. A page with a null ID has no `Page-ID` field and
    sorts last; ties on ID are broken by URL. Rows with the same ID, URL and content produce
    identical records. Empty input produces an empty archive. Other columns are ignored,
    regardless of their names.

    Args:
        captured_at: The `WARC-Date` of every record.
    """
    payload = coalesce(col(content_column).cast("binary"), lit(b""))
    uri = coalesce(nullif(sanitize_text(url_column), lit("")), lit("about:blank"))
    page_key = struct(
        isnull(id_column).alias("unnamed"), col(id_column).alias("id"), uri.alias("uri")
    )
    with ScratchDir(pages.sparkSession) as scratch:
        captures = scratch.store(
            pages.select(
                page_key.alias("page"),
                _address(payload).alias("address"),
                sha1_base32(payload).alias("sha1"),
                length(payload).alias("size"),
            )
        )
        # Materialize so both join inputs are plain scans and AQE can split skewed partitions.
        originals = scratch.store(
            captures.filter(col("size") >= min_revisit_bytes)
            .groupBy("address")
            .agg(F.min("page").alias("original"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        headers = (
            captures.join(originals, "address", "left")
            .withColumn("original", nullif("original", "page"))
            .withColumns(
                {"head": _build_headers(captured_at), "inline": isnull("original")}
            )
            .select("head", "address", "inline")
        )
        _write_archive(headers, pages.select(payload.alias("payload")), path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write existing records, as returned by `read_warc_files`, to a new archive at `path`.

    Records round-trip byte for byte, including duplicates. Null payloads are treated as empty.
    """
    records = records.select("head", coalesce("payload", lit(b"")).alias("payload"))
    address = _address(col("payload")).alias("address")
    _write_archive(
        records.select("head", address, lit(True).alias("inline")), records, path
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each reconstructed `record` with its full `payload`, even for revisit records.

    Every payload is verified against its content address; a missing or corrupt one fails the job.
    Adaptive query execution (AQE) handles join skew from payloads shared by many records.
    """
    headers = spark.read.parquet(f"{path}/heads")
    payloads = spark.read.parquet(f"{path}/payloads")
    joined = headers.join(payloads, "address", "left").withColumn(
        "payload", make_elementwise_udf(zstandard.decompress, "binary")(col("frame"))
    )
    error = raise_error(concat(lit("missing or altered payload "), F.hex("address")))
    is_valid = _address(col("payload")) == col("address")
    verified = joined.withColumn(
        "payload", when(is_valid, col("payload")).otherwise(error)
    )
    body = when(col("inline"), col("payload")).otherwise(lit(b""))
    return verified.select(
        concat("head", body, lit(RECORD_END)).alias("record"), "payload"
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both tables, deduplicating payloads by content and failing on hash collisions."""
    payload = col("payload")
    frames = payloads.select(
        _address(payload).alias("address"), compress_zstd(payload).alias("frame")
    )
    frames.distinct().write.parquet(f"{path}/payloads", compression="none")
    stored = headers.sparkSession.read.schema(frames.schema).parquet(f"{path}/payloads")
    if collision := stored.groupBy("address").count().filter("count > 1").first():
        raise ValueError(
            f"different payloads have the address {collision.address.hex()}"
        )
    headers.write.parquet(f"{path}/heads", compression="zstd")


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_headers(captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers for `page`, as a revisit if `original` is not null."""
    is_revisit = isnotnull("original")
    warc_date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http = build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc = build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": _escape_newlines("page.uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original")),
            "WARC-Refers-To-Target-URI": _escape_newlines("original.uri"),
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
            PAGE_ID_FIELD: _escape_newlines("page.id"),
            REFERS_TO_PAGE_FIELD: _escape_newlines("original.id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return concat(warc, http).cast("binary")


def _record_id(page_column: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record."""
    hex_digest = md5(concat(to_json(page_column), F.hex("address")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_newlines(column: str) -> Column:
    text = col(column).cast("string")
    return replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
