"""Column expressions and file I/O for WARC 1.1 records (ISO 28500).

A record consists of a head, a payload and two CRLFs. The head is the WARC header, plus the HTTP
header if the content block is an HTTP message.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sha1,
    substring,
    substring_index,
    transform,
    translate,
)

from tableferry.llm.columns import prepare_executors

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BYTES_PER_BATCH = 8 << 20


def build_header_block(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header from `start_line`, one line per non-null field, and a trailing blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(start_line), *lines), lit("\r\n\r\n"))


def get_header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a record or head, returning null if it is missing."""
    header = substring_index(record.cast("string"), "\r\n\r\n", 1)
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(header, pattern, 1), lit(""))


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest of `content` in WARC format: 32 characters of RFC 4648 base32."""
    hex_chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc_files(
    records_df: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write the binary `record` column as gzipped WARC files to the new directory `path`.

    Spark's text writer preserves the raw bytes and commits each file exactly once, even if tasks
    are retried. Output files are named `part-*.txt.gz`. Null records are skipped.
    """
    without_terminator = substring("record", 1, length("record") - len(RECORD_END))
    (
        records_df.filter("record IS NOT NULL")
        .select(without_terminator.cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(path, compression="gzip", lineSep=RECORD_END.decode())
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into `file`, `position`, `head` and `payload` columns.

    A task loads one raw file into memory and decompresses it record by record, so each file must be
    under 2 GB. Empty files yield no records. A corrupt file fails the job with an error naming it.
    """
    prepare_executors(spark)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    yield from _parse_record_batches(file_path, content.as_buffer())
                except (ValueError, EOFError, OSError) as error:
                    raise ValueError(f"{file_path} is damaged: {error}") from error

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        parse_files, "file string, position long, head binary, payload binary"
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload. Content-Length alone determines record boundaries."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its Content-Length says")
        separator_match = _HTTP_CONTENT_TYPE.search(header) and _BLANK_LINE.search(
            block
        )
        payload_start = separator_match.end() if separator_match else 0
        yield header + block[:payload_start], block[payload_start:]


def _parse_record_batches(
    file_path: str, content: pa.Buffer
) -> Iterator[pa.RecordBatch]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    rows, batch_bytes = [], 0
    for position, (head, payload) in enumerate(split_records(stream)):
        rows.append(
            {"file": file_path, "position": position, "head": head, "payload": payload}
        )
        batch_bytes += len(head) + len(payload)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
