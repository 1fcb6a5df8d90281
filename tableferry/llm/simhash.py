"""SimHash near-duplicate detection using the anchor points of a covering code.

Every bit string is within the covering radius of some codeword, its home anchor. If two strings are
within Hamming distance t, the home anchor of one is within radius + t of the other. Replicating
each string to all anchors in that range and comparing it with the strings assigned to each anchor
therefore finds every pair (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

With a Hamming code over all 64 bits and t = 3, each fingerprint would be replicated to over 10,000
anchors. Instead, the code is applied to each half: a pair within 3 bits is within 1 bit on at least
one half, which needs only 33 of 2^28 anchors per fingerprint and gives no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    from_json,
    isnull,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tableferry.llm.columns import make_elementwise_udf, temp_column_name, to_utf8
from tableferry.llm.tiles import find_edges_in_tiles, with_component_min
from tableferry.scratch import ScratchDir, materialize

_BITS = 64
_SEED = 42
_COVERING_RADIUS = 1
_SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints, up to 15.
        tile_rows: Fingerprints per anchor handled by one task. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_rows < 1
            or not 0 <= self.max_distance <= 15
        ):
            raise ValueError(f"out of range: {self}")


def simhash_groups(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components of matching fingerprints.

    Fingerprints are deduplicated before the search, so exact duplicates cost one entry, and skewed
    anchors are split across tasks.

    Null, empty or whitespace-only texts have fingerprint zero and are matched like any other.
    Each input row gives one output row, including duplicates. A component id is null only if all
    ids in the group are null. Empty input gives empty output. Other columns are ignored, whatever
    their names.

    Returns:
        `id_column`, `fingerprint` (a long) and `component_id`, the smallest id in the group.
    """
    grouped = _with_group_representative(documents, config, id_column, text_column)
    return grouped.select(
        col("row.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_copies(
    documents: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping one row with all its columns per `simhash_groups` group.

    The row with the smallest id is kept, with nulls last and ties broken by text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    join_key = temp_column_name()
    grouped = _with_group_representative(documents, config, id_column, text_column)
    # An inner join on a plain string key lets the aggregate and the join share one shuffle.
    representatives = (
        grouped.filter("row = first").select(to_json("row").alias(join_key)).distinct()
    )
    return (
        documents.withColumn(join_key, to_json(_row_order(id_column, text_column)))
        .dropDuplicates([join_key])
        .join(representatives, join_key)
        .drop(join_key)
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split only on ASCII whitespace. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - length + 1).view("<i8")[0])


@dataclass(frozen=True)
class CoveringCode:
    """The longest Hamming code that fits in `width` bits, with covering radius 1.

    Any remaining bits are unconstrained.
    """

    width: int

    @property
    def n_checks(self) -> int:
        return (self.width + 1).bit_length() - 1

    def syndrome(self, word: Column) -> Column:
        """Return 0 for a codeword, else the 1-based position of the bit to flip to reach one."""
        masks = (
            sum(
                1 << bit
                for bit in range(self.width)
                if self._syndrome_of(bit) >> check & 1
            )
            for check in range(self.n_checks)
        )
        parities = (bit_count(word.bitwiseAND(mask)) % 2 for mask in masks)
        return sum(parity * (1 << check) for check, parity in enumerate(parities))

    def flips(self, radius: int) -> list[list[int]]:
        """Return, per syndrome, the XOR masks to all codewords within `radius`, nearest first."""
        masks = [[] for _ in range(1 << self.n_checks)]
        for distance in range(radius + 1):
            for bits in combinations(range(self.width), distance):
                syndrome = reduce(xor, map(self._syndrome_of, bits), 0)
                masks[syndrome].append(sum(1 << bit for bit in bits))
        return masks

    def _syndrome_of(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 1 << self.n_checks else 0


def _with_group_representative(
    documents: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each document's sort key (`row`), `fingerprint` and group minimum key (`first`)."""
    simhash_udf = make_elementwise_udf(
        partial(fingerprint, shingle_words=config.shingle_words), "long"
    )
    fingerprints = materialize(
        documents.select(
            _row_order(id_column, text_column).alias("row"),
            simhash_udf(to_utf8(text_column)).alias("node"),
        )
    )
    with ScratchDir(documents.sparkSession) as scratch:
        nodes = scratch.store(
            fingerprints.groupBy("node").agg(F.min("row").alias("first"))
        )
        matcher = partial(_within_distance, config.max_distance)
        cell_members = _replicate_to_anchors(nodes, config.max_distance)
        edges = find_edges_in_tiles(cell_members, matcher, config.tile_rows, scratch)
        groups = materialize(with_component_min(nodes, edges, "first", scratch))
    return fingerprints.join(groups, "node").withColumnRenamed("node", "fingerprint")


def _row_order(id_column: str, text_column: str) -> Column:
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def _replicate_to_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to every anchor within the covering radius plus the threshold."""
    n_blocks = max(2, max_distance // 2 + 1)
    code = CoveringCode(_BITS // n_blocks)
    threshold = max_distance // n_blocks
    masks = from_json(
        lit(str(code.flips(_COVERING_RADIUS + threshold))), "array<array<long>>"
    )
    blocks = [
        shiftrightunsigned("node", block * code.width).bitwiseAND((1 << code.width) - 1)
        + (block << code.width)
        for block in range(n_blocks)
    ]
    return (
        nodes.select("node", explode(array(*blocks)).alias("block"))
        .select(
            "*",
            posexplode(masks[code.syndrome(col("block"))]).alias("nearness", "flip"),
        )
        .selectExpr("node", "block ^ flip AS cell", "nearness = 0 AS resident")
    )


def _within_distance(
    limit: int, hosts: pa.RecordBatch, visitors: pa.RecordBatch
) -> np.ndarray:
    diff_bits = hosts["node"].to_numpy()[:, None] ^ visitors["node"].to_numpy()
    return (np.bitwise_count(diff_bits.view(np.uint64)) <= limit) & (diff_bits != 0)
