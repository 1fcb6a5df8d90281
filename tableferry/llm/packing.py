"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is split into full windows and a remainder, and remainders are buffered in a pool.
Each window starts with the longest remaining chunk. A subset-sum table over the other chunk lengths
then finds the multiset that fills the window closest to capacity.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.llm.columns import prepare_executors, iter_slices, to_utf8
from tableferry.llm.vocabulary import ID_TYPE, read_tokenizer_definition, vocabulary_of

_SEQUENCES_PER_PARTITION = 1 << 33
_TOKENS_PER_BATCH = 1 << 20
_CHUNK_SCHEMA = """
    doc_tokens long, start long, token_ids binary, length long, sequence_id long, offset long
"""


class DocumentChunk(NamedTuple):
    """A contiguous slice of one document's token IDs, beginning at token offset `start`."""

    document: Any
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> DocumentChunk:
        token_ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return DocumentChunk(
            self.document, self.doc_tokens, self.start + start, token_ids
        )


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        window: Maximum sequence length in tokens.
        separator_id: Token ID appended to every document.
        max_slack: Maximum unused capacity after the best fit. A window with more is filled by
            splitting another chunk. If at least `window`, only documents longer than a window
            are split.
        pool_tokens: Number of remainder tokens a task buffers before packing them.
    """

    window: int = 1024
    separator_id: int = 0
    max_slack: int = 4
    pool_tokens: int = 8_000_000

    def __post_init__(self) -> None:
        if self.window < 1 or self.max_slack < 0:
            raise ValueError(
                "window must be positive, and max_slack must not be negative"
            )


def pack_documents(
    documents_df: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document in full and assign every token to exactly one sequence.

    No shuffle is needed: each task packs its own input in bounded memory, leaving at most one
    sequence per pool with more than `max_slack` unused capacity. Documents are sorted within each
    partition, so task retries produce the same sequences.

    Null or empty text encodes to just the separator. Rows with null or duplicate IDs are treated as
    separate documents. Among equal-length chunks, the last in document ID order is placed first.
    Empty input produces no rows. Other columns are ignored, regardless of their names.

    Returns:
        One row per chunk: `id_column`, `doc_tokens` (including the separator), `start` (within the
        document), `token_ids` (little-endian unsigned 32-bit integers), `length`, `sequence_id`
        (unique but not consecutive) and `offset` (within the sequence, contiguous from 0).
    """
    prepare_executors(documents_df.sparkSession)
    tokenizer_definition = read_tokenizer_definition(tokenizer_file)
    texts_df = documents_df.select(
        col(id_column).alias("id"), to_utf8(text_column).alias("text")
    )
    schema = StructType([texts_df.schema["id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            sequences = fill_sequences(
                _encode_documents(
                    partition_batches, tokenizer_definition, packing.separator_id
                ),
                packing,
            )
            sequences_with_ids = zip(
                count(partition_id * _SEQUENCES_PER_PARTITION), sequences
            )
            for sequence_batch in batched(
                sequences_with_ids, max(1, _TOKENS_PER_BATCH // packing.window)
            ):
                rows = [
                    row
                    for sequence_id, chunks in sequence_batch
                    for row in _to_chunk_rows(sequence_id, chunks)
                ]
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    # Use the partition ID because, unlike the task index, it stays unique if the result is coalesced.
    return (
        texts_df.sortWithinPartitions("id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack_partitions, schema)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    chunks_df: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output into `sequence_id`, `n_tokens` and padded `token_ids`.

    A sequence is padded to `window` unless its length is a power of two. Each aggregation group
    holds at most one window of tokens.
    """
    ordered_token_ids = array_sort(collect_list(struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_token_ids, lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
    )
    padding = lit(np.array(padding_id, ID_TYPE).tobytes())
    padded_token_ids = rpad("token_ids", window * ID_TYPE.itemsize, padding)
    return sequences_df.withColumn(
        "token_ids",
        when(bit_count("n_tokens") == 1, col("token_ids")).otherwise(padded_token_ids),
    )


def fill_sequences(
    documents: Iterable[DocumentChunk], packing: PackingConfig
) -> Iterator[list[DocumentChunk]]:
    """Pack a stream of whole documents, yielding the chunks of each sequence."""
    pool, pooled_tokens = [], 0
    for document in documents:
        remainder_start = document.length - document.length % packing.window
        for start in range(0, remainder_start, packing.window):
            yield [document.part(start, start + packing.window)]
        if remainder_start < document.length:
            pool.append(document.part(remainder_start, document.length))
            pooled_tokens += document.length - remainder_start
        if pooled_tokens >= packing.pool_tokens:
            yield from _fill_underfull_windows(
                _pack_min_slack_windows(pool, packing.window), packing
            )
            pool, pooled_tokens = [], 0
    yield from _fill_underfull_windows(
        _pack_min_slack_windows(pool, packing.window), packing
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return the chunk count per length whose total is closest to `capacity` without exceeding it.

    Bit s of `reachable_sums` is set if the lengths seen so far can sum to s. The search stops at an
    exact fit, and backtracking uses as few of the later lengths as possible. Passing the (length,
    count) pairs longest first therefore saves the short, easy-to-place chunks for later windows.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, n_available in length_counts:
        history.append((length, reachable_sums))
        for _ in range(min(n_available, capacity // length)):
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break

    counts = {}
    total = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            counts[length] = counts.get(length, 0) + 1
            total -= length
    return counts


def _pack_min_slack_windows(
    pool: list[DocumentChunk], window: int
) -> Iterator[list[DocumentChunk]]:
    chunks_by_length = defaultdict(list)
    for chunk in pool:
        chunks_by_length[chunk.length].append(chunk)
    lengths = sorted(chunks_by_length)

    def pop_chunk(length: int) -> DocumentChunk:
        if len(chunks_by_length[length]) == 1:
            lengths.remove(length)
        return chunks_by_length[length].pop()

    while lengths:
        longest_chunk = pop_chunk(lengths[-1])
        slack = window - longest_chunk.length
        candidate_lengths = reversed(lengths[: bisect_right(lengths, slack)])
        counts = solve_subset_sum(
            ((length, len(chunks_by_length[length])) for length in candidate_lengths),
            slack,
        )
        yield [
            longest_chunk,
            *(
                pop_chunk(length)
                for length, n_chunks in counts.items()
                for _ in range(n_chunks)
            ),
        ]


def _fill_underfull_windows(
    windows: Iterable[list[DocumentChunk]], packing: PackingConfig
) -> Iterator[list[DocumentChunk]]:
    """Fill windows that exceed `max_slack` from the emptiest windows, splitting chunks as needed."""

    def get_slack(chunks: list[DocumentChunk]) -> int:
        return packing.window - sum(chunk.length for chunk in chunks)

    pending_windows = sorted(windows, key=get_slack, reverse=True)
    source_index = 0
    while source_index < len(pending_windows):
        chunks = pending_windows.pop()
        slack = get_slack(chunks)
        while slack > packing.max_slack and source_index < len(pending_windows):
            chunk = pending_windows[source_index].pop()
            if chunk.length > slack:
                pending_windows[source_index].append(chunk.part(slack, chunk.length))
            elif not pending_windows[source_index]:
                source_index += 1
            chunks.append(chunk.part(0, slack))
            slack -= chunks[-1].length
        yield chunks


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_definition: str, separator_id: int
) -> Iterator[DocumentChunk]:
    separator_bytes = np.array(separator_id, ID_TYPE).tobytes()
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            encoded = vocabulary_of(tokenizer_definition).encode(
                batch["text"][row_slice]
            )
            for doc_id, token_ids in zip(
                batch["id"][row_slice].to_pylist(), encoded.to_pylist()
            ):
                yield DocumentChunk(
                    doc_id,
                    len(token_ids) // ID_TYPE.itemsize + 1,
                    0,
                    token_ids + separator_bytes,
                )


def _to_chunk_rows(sequence_id: int, chunks: list[DocumentChunk]) -> Iterator[tuple]:
    offset = 0
    for chunk in chunks:
        yield *chunk, chunk.length, sequence_id, offset
        offset += chunk.length
