"""Tests that sequence packing places every token exactly once, with little padding."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import queries
from tableferry.llm.packing import (
    PackingConfig,
    DocumentChunk,
    assemble_sequences,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    load_reference_tokenizer,
    make_prose,
)
from tests.support import collect_row_counts, make_row_counts, make_df


def make_pieces(lengths: list[int]) -> list[DocumentChunk]:
    token_arrays = (np.arange(length, dtype="<u4") for length in lengths)
    return [
        DocumentChunk(i, len(ids), 0, ids.tobytes())
        for i, ids in enumerate(token_arrays)
    ]


def sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    spans_by_sequence = defaultdict(list)
    for chunk in chunks:
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    totals = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, total = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets
        totals.append(total)
    return totals


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 50),
)
def test_subset_sum_matches_brute_force(available_counts, capacity):
    candidates = product(*(range(count + 1) for count in available_counts.values()))
    best = max(
        total
        for candidate in candidates
        if (total := np.dot(candidate, list(available_counts))) <= capacity
    )

    counts = solve_subset_sum(available_counts.items(), capacity)

    assert sum(length * count for length, count in counts.items()) == best
    assert all(count <= available_counts[length] for length, count in counts.items())


def test_finds_exact_fits_where_greedy_longest_first_fails():
    sequences = fill_sequences(
        make_pieces([5, 4, 4, 3, 2, 2]), PackingConfig(window=10, max_slack=10)
    )

    lengths = ([chunk.length for chunk in chunks] for chunks in sequences)
    assert sorted(lengths) == [[4, 2, 4], [5, 2, 3]]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 70), max_size=40),
    st.integers(0, 3),
    st.sampled_from([40, 10**6]),
)
def test_tokens_are_packed_once_with_at_most_one_underfilled_sequence_per_pool(
    lengths, max_slack, pool_tokens
):
    documents = make_pieces(lengths)

    sequences = list(
        fill_sequences(
            documents, PackingConfig(32, max_slack=max_slack, pool_tokens=pool_tokens)
        )
    )

    reassembled = defaultdict(bytes)
    for chunk in sorted(chunk for chunks in sequences for chunk in chunks):
        assert chunk.length and chunk.start * 4 == len(reassembled[chunk.document])
        reassembled[chunk.document] += chunk.ids
    assert reassembled == {doc.document: doc.ids for doc in documents}
    slacks = [32 - sum(chunk.length for chunk in chunks) for chunks in sequences]
    assert all(slack >= 0 for slack in slacks)
    assert sum(slack > max_slack for slack in slacks) <= sum(lengths) // pool_tokens + 1


def test_packed_corpus_matches_reference_tokenizer_with_little_padding(
    spark, corpus_dir, corpus_column
):
    texts = corpus_column("documents", "text")
    encodings = load_reference_tokenizer().encode_batch(
        [text or "" for text in texts.values()]
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }

    chunks = queries.packed_chunks(spark, corpus_dir).collect()

    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(chunks):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    totals = sequence_lengths(chunks)
    assert max(totals) == 1024
    assert sum(totals) > 0.997 * 1024 * len(totals)


def test_edge_case_rows_are_fully_packed_regardless_of_row_order(spark):
    rows = EDGE_CASE_DOCUMENTS + [(n, make_prose(1, 30)) for n in range(20)]
    docs_df = make_documents_df(spark, rows, "id", "length", "offset")
    tokenizer = load_reference_tokenizer()

    config = PackingConfig(window=256, separator_id=50256)
    chunks = pack_documents(docs_df, packing=config).coalesce(1).collect()

    expected_ids = [
        n for _, text in rows for n in [*tokenizer.encode(text or "").ids, 50256]
    ]
    packed_ids = np.frombuffer(b"".join(chunk.token_ids for chunk in chunks), "<u4")
    assert sorted(packed_ids.tolist()) == sorted(expected_ids)
    assert max(sequence_lengths(chunks)) == 256
    reordered_df = docs_df.sortWithinPartitions("text", ascending=False)
    assert collect_row_counts(pack_documents(reordered_df)) == collect_row_counts(
        pack_documents(docs_df)
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    schema = "sequence_id long, offset long, length long, token_ids binary"
    chunks_df = make_df(
        spark,
        schema,
        (1, 2, 1, to_bytes(3)),
        (1, 0, 2, to_bytes(9, 8)),
        (2, 0, 2, to_bytes(4, 5)),
    )

    assert collect_row_counts(
        assemble_sequences(chunks_df, window=5, padding_id=7)
    ) == make_row_counts((1, 3, to_bytes(9, 8, 3, 7, 7)), (2, 2, to_bytes(4, 5)))


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
