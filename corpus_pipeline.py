"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Every
stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from tableferry.llm.packing import pack_documents
from tableferry.llm.quality_classifier import classify_quality, train_quality_classifier
from tableferry.llm.quality_rules import apply_quality_rules, train_quality_model
from tableferry.llm.queries import (
    SIMHASH_CONFIG,
    PACKING_CONFIG,
    describe_chunks,
    read_table,
)
from tableferry.llm.secret_scan import redact_secrets
from tableferry.llm.simhash import drop_near_copies
from tableferry.scratch import ScratchDir, materialize


def drop_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on heuristic labels for `docs` and drop the documents it rejects.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _unpack_kept_rows(
        classify_quality(_pack_rows(docs), train_quality_classifier(docs))
    )


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled good.

    The model is trained on the raw corpus because `docs` no longer contains the negative examples.
    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return _unpack_kept_rows(
        apply_quality_rules(_pack_rows(docs), train_quality_model(corpus, labels))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each cluster of near-duplicates.

    Exact duplicates collapse to one row. Null and empty texts together form a single cluster.
    """
    return drop_near_copies(docs, SIMHASH_CONFIG)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. All rows are kept, including null texts."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. A null or empty text yields only the separator."""
    return describe_chunks(pack_documents(docs, packing=PACKING_CONFIG), "token_ids")


STAGES = [
    ("quality_classifier", drop_by_classifier),
    ("quality_rules", drop_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory.

    Texts are never truncated. Empty input produces no chunks.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with columns added by an operator."""
    return docs.select(struct("*").alias("row"), "text")


def _unpack_kept_rows(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter("kept").select("row.*")
