"""Queries that run each operator on a full corpus table and return a compact result per row.

The corpus directory contains `documents` (doc_id, text), `labels` (doc_id, quality), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding), each stored as `NAME.parquet`.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tableferry.llm.archive import (
    PAGE_ID_FIELD,
    REFERS_TO_PAGE_FIELD,
    archive_pages,
    read_archive,
)
from tableferry.llm.bpe import decode_ids, encode_texts
from tableferry.llm.embedding_dedup import CosineSearchConfig, group_similar_embeddings
from tableferry.llm.extraction import extract_main_text, practice_pages, train_extractor
from tableferry.llm.license_scan import scan_licenses
from tableferry.llm.packing import PackingConfig, pack_documents
from tableferry.llm.quality_classifier import classify_quality, train_quality_classifier
from tableferry.llm.quality_rules import apply_quality_rules, train_quality_model
from tableferry.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tableferry.llm.simhash import SimHashConfig, simhash_groups
from tableferry.llm.warc import get_header_field, sha1_base32
from tableferry.scratch import new_scratch_path

SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
PACKING_CONFIG = PackingConfig(window=1024, separator_id=0)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and summarise each record."""
    path = new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, sf_dir, "pages"), path, datetime.now(UTC))
    record = col("record")
    payload = col("payload")
    return read_archive(spark, path).select(
        get_header_field(record, PAGE_ID_FIELD).cast("long").alias("page_id"),
        length(payload).cast("long").alias("payload_bytes"),
        sha1_base32(payload).alias("payload_digest"),
        get_header_field(record, "WARC-Type").alias("record_type"),
        get_header_field(record, REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
    )


# Every five hex digits of the digest map to four base32 digits.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digits,
           min(page_id) OVER (PARTITION BY payload) AS first_page
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digits, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) % 32
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = first_page THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM payloads
"""


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95."""
    return group_similar_embeddings(
        read_table(spark, sf_dir, "embeddings"), CosineSearchConfig(threshold=0.95)
    )


def weak_label_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a classifier trained only on heuristic votes."""
    documents = read_table(spark, sf_dir, "documents")
    scored = classify_quality(documents, train_quality_classifier(documents))
    return scored.select("doc_id", "quality_score", "kept")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    model = train_extractor(practice_pages(spark))
    return extract_main_text(read_table(spark, sf_dir, "pages"), model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    return encode_texts(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(decode_ids("token_ids"), 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licences detected in each document and the highest confidence score."""
    findings = concat("phrases", "licenses")
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        _format_labels(col("phrases")).alias("base_labels"),
        _format_labels(findings).alias("labels"),
        coalesce(array_max(findings["confidence"]), lit(0.0)).alias("score"),
    )


def quality_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document metrics and apply fixed thresholds and a model trained on `labels`."""
    documents = read_table(spark, sf_dir, "documents")
    scorer = train_quality_model(documents, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(documents.select("doc_id", "text"), scorer).drop("text")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    Base pattern spans cover the full match, so an assignment's span starts at the variable name.
    """
    base_secrets = _filter_secrets_by_kind(*BASE_PATTERNS)
    return scan_secrets(read_table(spark, sf_dir, "documents"), with_names=True).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(_format_spans(base_secrets), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def packed_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and report each chunk's position."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), packing=PACKING_CONFIG
    )
    return describe_chunks(chunks)


def describe_chunks(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select chunk metadata and a checksum of the token ids, followed by `extra_columns`."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose fingerprints over 3-word shingles are within Hamming distance 3."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"), SIMHASH_CONFIG)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_labels(findings: Column) -> Column:
    return array_join(array_sort(array_distinct(findings["label"])), ",")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
