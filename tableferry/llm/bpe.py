"""BPE encoding in which text that documents share is encoded once, and decoding.

A rolling hash cuts every text into chunks at places that depend only on the bytes just before, so a
shared passage gives the same chunks wherever it stands. Chunks are counted over the whole corpus by
digest. One document encodes each repeated chunk, and a join hands the ids to all that contain it.
Ids next to a cut may be wrong, so the joins between chunks are then repaired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    length,
    xxhash64,
)
from pyspark.sql.types import StructType

from tableferry.llm.columns import (
    SLICE_BYTES,
    compress_zstd,
    make_batch_udf,
    iter_slices,
    to_utf8,
)
from tableferry.llm.vocabulary import (
    ID_TYPE,
    Vocabulary,
    split_at_offsets,
    flatten,
    concat_runs,
    read_tokenizer_definition,
    spellings_of,
    vocabulary_of,
    word_offsets,
)
from tableferry.scratch import materialize

_WINDOW_BYTES = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


def encode_texts(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 512,
) -> DataFrame:
    """Encode each whole text exactly as `tokenizers` does without special tokens added.

    Texts are shuffled once, compressed. All other shuffles carry digests, or the ids of repeated
    chunks. Copies of a text are spread by their ids, and adaptive execution splits the join on a
    chunk that very many documents hold.

    A null or empty text has no ids. Every row gives one row, also where ids are null or repeated,
    and an empty table gives none. Other columns are ignored, whatever their names.

    Args:
        tokenizer_file: A byte-level BPE in the format of `tokenizers`; see `read_definition`.
        chunk_bytes: The mean size of a chunk. It changes what is reused, never the result.

    Returns:
        `id_column`, `token_ids` (little-endian unsigned 32-bit integers) and `n_tokens`.
    """
    if not 2 * _WINDOW_BYTES <= chunk_bytes <= 1 << 15:
        raise ValueError(
            f"chunk_bytes must lie between {2 * _WINDOW_BYTES} and {1 << 15}"
        )
    definition = read_tokenizer_definition(tokenizer_file)
    # Documents look chunks up by content, so two that share a route do each other no harm.
    texts = documents.select(
        xxhash64(id_column, text_column).alias("route"),
        col(id_column).alias("id"),
        to_utf8(text_column).alias("text"),
    )
    digests = make_batch_udf(
        partial(_compute_chunk_digests, chunk_bytes), "array<long>"
    )("text")
    uses = materialize(
        texts.select("route", explode_outer(digests).alias("digest"))
    ).dropna()
    assigned = (
        uses.groupBy("digest")
        .agg(F.min("route").alias("route"), count("*").alias("n_uses"))
        .filter("n_uses > 1")
        .groupBy("route")
        .agg(collect_list("digest").alias("wanted"))
    )

    # Both joins take the same columns of `packed`, so they read the same shuffle.
    packed = texts.withColumn("text", compress_zstd(col("text")))
    encoded = (
        packed.join(assigned, "route")
        .mapInArrow(
            partial(_encode_assigned_chunks, definition, chunk_bytes),
            "digest long, ids binary",
        )
        .distinct()
    )
    reusable = (
        uses.join(encoded, "digest")
        .groupBy("route")
        .agg(collect_set("ids").alias("known"))
    )
    schema = StructType([texts.schema["id"]]).add("token_ids", "binary")
    return (
        packed.join(reusable, "route", "left")
        .mapInArrow(partial(_encode_with_reuse, definition, chunk_bytes), schema)
        .select(
            col("id").alias(id_column),
            "token_ids",
            (length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        )
    )


def decode_ids(token_ids: str | Column, tokenizer_file: str | None = None) -> Column:
    """The text that ids spell, special tokens included.

    As in `tokenizers`, unknown ids are skipped and a broken character becomes U+FFFD. Null or empty
    ids give empty text.
    """
    return make_batch_udf(
        partial(_decode_batch, read_tokenizer_definition(tokenizer_file)), "string"
    )(token_ids)


@dataclass(frozen=True)
class Chunks:
    """Texts laid end to end, with the offsets of the texts and of their chunks."""

    content: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int) -> Chunks:
        """Cut between characters wherever the gear hash of the last 16 bytes is small enough."""
        content, text_offsets = flatten(texts)
        # hash[i] = 2 * hash[i - 1] + gear[byte i] in 16 bits, summed here by doubling the window.
        rolling = _GEAR_TABLE[content]
        for span in (1, 2, 4, 8):
            rolling[span:] += rolling[:-span] << span
        places = np.flatnonzero(rolling[:-1] < (1 << 16) // chunk_bytes) + 1
        places = np.union1d(places[content[places] & 0xC0 != 0x80], text_offsets)
        # A cut needs a whole window of its own text, which also rules out tiny chunks.
        places = places[1:][np.diff(places) >= _WINDOW_BYTES]
        return cls(content, text_offsets, np.union1d(places, text_offsets))

    @property
    def values(self) -> pa.Array:
        return split_at_offsets(self.content, self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first chunk, and then the number of chunks."""
        return np.searchsorted(self.offsets, self.text_offsets)

    def digests(self) -> pa.Array:
        chunks = self.values.to_numpy(zero_copy_only=False)
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64)
        return pa.array(digests.view(np.int64))


def repair_chunk_boundaries(
    vocabulary: Vocabulary, chunks: Chunks, chunk_ids: pa.Array
) -> pa.Array:
    """The ids of the whole texts, given the ids that each chunk has on its own.

    The words at each join are encoded again. Wherever that changes their ids, so are their
    neighbours, until the new ids agree exactly with the old on both sides. Beyond a word that
    agrees, a chunk is split as the whole text is, so its own ids stand.
    """
    offsets = word_offsets(chunks.content, chunks.text_offsets)
    words = split_at_offsets(chunks.content, offsets)
    draft = vocabulary.regroup(flatten(chunk_ids)[0].view(ID_TYPE), offsets)
    versions, latest = [draft], np.arange(len(words))

    joins = np.setdiff1d(chunks.offsets, chunks.text_offsets)
    suspects = np.unique(np.searchsorted(offsets, joins, side="right") - 1)
    while len(suspects):
        again = vocabulary.encode(words.take(suspects))
        latest[suspects] = sum(map(len, versions)) + np.arange(len(suspects))
        versions.append(again)
        changed = suspects[
            pc.not_equal(again, draft.take(suspects)).to_numpy(zero_copy_only=False)
        ]
        neighbours = np.unique(np.clip([changed - 1, changed + 1], 0, len(words) - 1))
        suspects = neighbours[latest[neighbours] == neighbours]

    repaired = pa.concat_arrays(versions).take(latest)
    return concat_runs(repaired, np.searchsorted(offsets, chunks.text_offsets))


def _compute_chunk_digests(chunk_bytes: int, texts: pa.Array) -> pa.Array:
    parts = (Chunks.of(texts[part], chunk_bytes) for part in iter_slices(texts))
    return pa.concat_arrays(
        [pa.ListArray.from_arrays(p.firsts, p.digests()) for p in parts]
    )


def _decompress_and_chunk(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
    """Rows with the chunks of their compressed texts, a few megabytes at a time."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        texts, size = [], 0
        for stop, frame in enumerate(batch["text"], start=1):
            texts.append(decompressor.decompress(frame.as_py()))
            size += len(texts[-1])
            if size >= SLICE_BYTES or stop == len(batch):
                chunks = Chunks.of(pa.array(texts, pa.large_binary()), chunk_bytes)
                yield batch[stop - len(texts) : stop], chunks
                texts, size = [], 0


def _encode_assigned_chunks(
    definition: str, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The digests and ids of the repeated chunks that these texts were chosen to encode."""
    for rows, chunks in _decompress_and_chunk(batches, chunk_bytes):
        digests = chunks.digests()
        places = pc.index_in(rows["wanted"].flatten(), digests).drop_null().unique()
        ids = vocabulary_of(definition).encode(chunks.values.take(places))
        ids = _cast_ids(ids, ID_TYPE, _shuffle_dtype(definition))
        yield pa.record_batch(
            {"digest": digests.take(places), "ids": ids.cast(pa.binary())}
        )


def _encode_with_reuse(
    definition: str, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the chunks whose ids are not `known`, put all in order and repair the joins."""
    for rows, chunks in _decompress_and_chunk(batches, chunk_bytes):
        vocabulary = vocabulary_of(definition)
        reused = _cast_ids(rows["known"].flatten(), _shuffle_dtype(definition), ID_TYPE)
        # Ids are matched by the bytes that they spell, so a collision of digests does no harm.
        places = pc.index_in(chunks.values, _ids_to_bytes(definition, reused))
        places = places.fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        places[new] = len(reused) + np.arange(len(new))
        pieces = [reused, vocabulary.encode(chunks.values.take(new))]
        ids = repair_chunk_boundaries(
            vocabulary, chunks, pa.concat_arrays(pieces).take(places)
        )
        yield pa.record_batch({"id": rows["id"], "token_ids": ids.cast(pa.binary())})


def _shuffle_dtype(definition: str) -> np.dtype:
    """The narrowest integers that hold every id of the vocabulary."""
    return np.min_scalar_type(len(spellings_of(definition)) - 1)


def _cast_ids(ids: pa.Array, old: np.dtype, new: np.dtype) -> pa.Array:
    content, offsets = flatten(ids)
    return split_at_offsets(content.view(old).astype(new), offsets // old.itemsize)


def _ids_to_bytes(definition: str, token_ids: pa.Array) -> pa.Array:
    spellings, (content, offsets) = spellings_of(definition), flatten(token_ids)
    ids = content.view(ID_TYPE)
    tokens = spellings.take(pa.array(ids, mask=ids >= len(spellings)))
    return concat_runs(tokens, offsets // ID_TYPE.itemsize)


def _decode_batch(definition: str, token_ids: pa.Array) -> pa.Array:
    token_ids, results = token_ids.fill_null(b""), []
    for part in iter_slices(token_ids):
        texts = _ids_to_bytes(definition, token_ids[part]).to_pylist()
        results.append(
            pa.array([text.decode(errors="replace") for text in texts], pa.string())
        )
    return pa.concat_arrays(results)
