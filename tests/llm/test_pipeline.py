"""End-to-end tests that the packed output reflects every pipeline stage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

import corpus_pipeline
from tableferry.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    junk,
    load_reference_tokenizer,
    make_prose,
)
from tests.support import make_df

CLEAN_DOCS = {n: make_prose(n + 100) for n in range(100)}
JUNK_DOCS = {n: junk(n) for n in range(100, 132)}
SHORT_DOCS = {140: make_prose(1, 40)}
DUPLICATE_DOCS = {150: CLEAN_DOCS[1], 151: CLEAN_DOCS[2].replace(" ", "  ", 3)}
# The password is a dummy test value.
DOCS_WITH_SECRETS = {160: f"{make_prose(2)} password: hunter2000 {make_prose(3)}"}


def write_corpus(spark, directory, rows) -> str:
    colliding_columns = ("n_chars", "kept", "row", "n_words", "quality_score")
    make_documents_df(spark, rows, *colliding_columns).write.parquet(
        str(directory / "documents.parquet")
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id, _ in rows
        if doc_id in CLEAN_DOCS | JUNK_DOCS
    ]
    make_df(spark, "doc_id long, quality int", *labels).write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


def decode_documents(chunks_df) -> dict[int, str]:
    ids_by_doc = defaultdict(list)
    tokenizer = load_reference_tokenizer()
    for chunk in sorted(chunks_df.filter("doc_id >= 0").collect()):
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_each_stage_takes_effect_and_preserves_columns(spark, tmp_path):
    rows = [
        *(
            CLEAN_DOCS | JUNK_DOCS | SHORT_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS
        ).items(),
        *EDGE_CASE_DOCUMENTS,
    ]
    input_dir = write_corpus(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES

    columns, ids_after_stage = docs_df.columns, []
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.columns == columns
        ids_after_stage.append(
            [doc_id for [doc_id] in docs_df.select("doc_id").collect()]
        )

    assert not {*JUNK_DOCS, -1, -2, -3} & set(ids_after_stage[0])
    assert set(ids_after_stage[0]) - set(ids_after_stage[1]) >= set(SHORT_DOCS)
    assert set(ids_after_stage[1]) - set(ids_after_stage[2]) == set(DUPLICATE_DOCS)
    assert [ids.count(-8) for ids in ids_after_stage] == [3, 3, 2, 2]
    assert {-6, None} <= set(ids_after_stage[3])
    redacted = {160: DOCS_WITH_SECRETS[160].replace("hunter2000", "[REDACTED]")}
    assert decode_documents(pack(spark, docs_df, input_dir)) == CLEAN_DOCS | redacted
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_drops_low_quality_and_retains_high_quality_corpus_texts(
    spark, corpus_dir, corpus_column
):
    texts = corpus_column("documents", "text")
    labels = corpus_column("labels", "quality")

    output_docs = decode_documents(corpus_pipeline.run(spark, corpus_dir))

    high_quality_texts = {
        texts[doc_id]
        for doc_id, label in labels.items()
        if label and len(texts[doc_id].split()) >= 50
    }
    assert len(
        high_quality_texts & {texts[doc_id] for doc_id in output_docs}
    ) >= 0.95 * len(high_quality_texts)
    assert sum(labels.get(doc_id) == 0 for doc_id in output_docs) <= 1
    assert len(set(output_docs.values())) == len(output_docs)


def test_empty_input_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
