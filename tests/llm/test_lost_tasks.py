"""Tests that results are unchanged when a task fails midway and is retried with reordered rows."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tableferry.llm.archive import archive_pages, read_archive
from tableferry.llm.bpe import encode_texts
from tableferry.llm.embedding_dedup import CosineSearchConfig, group_similar_embeddings
from tableferry.llm.packing import PackingConfig, pack_documents
from tableferry.llm.quality_classifier import classify_quality, train_quality_classifier
from tableferry.llm.quality_rules import apply_quality_rules, train_quality_model
from tableferry.llm.simhash import drop_near_copies
from tableferry.scratch import new_scratch_path
from tests.llm.samples import junk, make_prose
from tests.support import collect_row_counts, make_df

TEXTS = [
    *(make_prose(n % 25, 60 + n % 25) for n in range(40)),
    *map(junk, range(12)),
    None,
    "",
]
ROWS = [
    (
        n,
        text,
        int(n < 40),
        (np.random.default_rng(n % 20).normal(size=16) + n / 500).tolist(),
    )
    for n, text in enumerate(TEXTS)
]


def with_task_failures(rows):
    """Wrap `rows` so that each task reading it fails once, after emitting half of its partition."""

    def fail_first_attempt(batches):
        for batch in pa.Table.from_batches(batches).combine_chunks().to_batches():
            if not TaskContext.get().attemptNumber():
                yield batch[: len(batch) // 2]
                raise RuntimeError("the executor is gone")
            yield batch[::-1]

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def archived(rows):
    path = new_scratch_path(rows.sparkSession, "archive")
    timestamp = datetime(2024, 3, 1, 12, tzinfo=UTC)
    archive_pages(
        rows.selectExpr("doc_id AS page_id", "'' AS url", "text AS html"),
        path,
        timestamp,
    )
    return read_archive(rows.sparkSession, path)


def grouped_vectors(rows):
    return group_similar_embeddings(
        rows, CosineSearchConfig(cell_rows=4), id_column="doc_id"
    )


def classified(rows):
    return classify_quality(
        rows.select("doc_id", "text"), train_quality_classifier(rows)
    )


def judged_by_rules(rows):
    return apply_quality_rules(
        rows.select("doc_id", "text"), train_quality_model(rows, rows)
    )


def packed(rows):
    return pack_documents(rows, packing=PackingConfig(window=256, pool_tokens=1000))


def without_copies(rows):
    return drop_near_copies(rows.drop("embedding"))


@pytest.mark.parametrize(
    "job",
    [
        archived,
        grouped_vectors,
        classified,
        judged_by_rules,
        encode_texts,
        packed,
        without_copies,
    ],
)
def test_task_retries_do_not_change_result(spark, job):
    schema = "doc_id long, text string, quality int, embedding array<float>"
    df = make_df(spark, schema, *ROWS).repartition(2, "doc_id")

    baseline = collect_row_counts(job(df))

    assert baseline
    assert collect_row_counts(job(with_task_failures(df))) == baseline
