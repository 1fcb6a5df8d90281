"""Cosine near-duplicate detection using an inverted multi-index and exact verification."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from tableferry.llm.columns import make_batch_udf, prepare_executors
from tableferry.llm.multi_index import MultiIndex
from tableferry.llm.tiles import find_edges_in_tiles, with_component_min
from tableferry.scratch import ScratchDir, materialize

log = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_CENTROID = 8
_BORDERLINE_PAIRS = 4000
_VECTORS_PER_QUERY = 20
_QUERY_BATCH_SIZE = 8192
_COSINE_BATCH_SIZE = 1 << 20
_PROBE_MARGIN_STEP = 2**-10


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and index settings for near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to match.
        target_recall: Fraction of true matches to find. It must be met both for pairs exactly at
            the threshold and for the matches that brute-force search finds in the data.
        sample_rows: Maximum number of vectors used to fit the codebooks. Every vector is indexed.
        recall_queries: Initial number of brute-force queries used to measure recall.
        cell_rows: Target mean number of vectors per index cell.
        tile_rows: Number of vectors from one cell per task. Does not affect the result.
        recall_groups: Queries are added until their matches span this many connected components,
            or until the query count reaches both `sample_rows` and 5% of all vectors. In the latter
            case the search covers every observed match, and warns unless all vectors were queried.
    """

    threshold: float = 0.95
    target_recall: float = 0.99
    sample_rows: int = 32_768
    recall_queries: int = 512
    cell_rows: int = 256
    tile_rows: int = 512
    recall_groups: int = 300

    def __post_init__(self) -> None:
        sample_sizes = (self.sample_rows, self.recall_queries, self.recall_groups)
        sizes = (*sample_sizes, self.cell_rows, self.tile_rows)
        if not (
            0 < self.threshold <= 1 and 0 < self.target_recall <= 1 and min(sizes) > 0
        ):
            raise ValueError(f"out of range: {self}")


def group_similar_embeddings(
    embeddings: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group vectors into connected components by double-precision cosine similarity.

    A pair matches only if its similarity is at least the threshold. Identical vectors are
    deduplicated before the search and always match. Skewed cells are split across tasks, which
    count edges without materializing the pairs.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element or
    vectors of different dimensions. Each input row produces one output row, and duplicate rows
    match each other. A component id is null only if all ids in the component are null. Empty input
    returns no rows. Other columns are ignored, regardless of their names.

    Returns:
        `id_column`, `n_links` (number of other rows matched directly), `component_id` (minimum id
        in the row's component, including its own) and `kept` (whether the row has that id).
    """
    keyed_df = embeddings.select(
        col(id_column).alias("id"),
        col(vector_column).alias("vector"),
        _hash_valid_vector(col(vector_column)).alias("key"),
    )
    with ScratchDir(embeddings.sparkSession) as scratch:
        nodes = scratch.store(
            keyed_df.where("key IS NOT NULL")
            .groupBy("key")
            .agg(
                first("vector").alias("vector"),
                F.min("id").alias("least_id"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        verify = partial(_verify_candidate_pairs, config.threshold)
        edges = find_edges_in_tiles(
            _assign_to_cells(nodes, config), verify, config.tile_rows, scratch
        )
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = materialize(
            with_component_min(nodes, edges, "least_id", scratch)
            .join(degrees, "node", "left")
            .selectExpr(
                "key", "least_id", "coalesce(n_links, 0) + copies - 1 AS n_links"
            )
        )
    component_id = coalesce("least_id", "id")
    return keyed_df.join(components, "key", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _hash_valid_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    return when(
        is_valid, struct(*(xxhash64(lit(salt), vector).alias(salt) for salt in "ab"))
    )


def _assign_to_cells(nodes: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Return one row per vector for its primary cell and for each additional cell it probes.

    Each pair only needs one comparison, so a vector skips cells with a lower id than its own.
    """
    n_vectors, width = nodes.agg(count("*"), F.max(size("vector"))).first()
    if n_vectors:
        index, probe_margin = _fit_index(nodes, n_vectors, width, config)
        cells = make_batch_udf(
            partial(_select_probe_cells, index, probe_margin, width), "array<long>"
        )("vector")
    else:
        cells = array().cast("array<long>")
    return nodes.select("*", posexplode_outer(cells).alias("visit", "cell")).selectExpr(
        "node", "copies", "vector", "cell", "visit = 0 AS resident"
    )


def _fit_index(
    nodes: DataFrame, n_vectors: int, width: int, config: CosineSearchConfig
) -> tuple[MultiIndex, float]:
    """Fit the index and return it with the probe margin needed to reach the target recall."""
    sample_table = (
        nodes.orderBy("key").limit(config.sample_rows).select("vector").toArrow()
    )
    sample = _to_unit_vectors(sample_table["vector"].combine_chunks(), width)
    rng = np.random.default_rng(0)
    target_centroids = math.ceil(math.sqrt(n_vectors / config.cell_rows))
    n_centroids = max(
        1, min(target_centroids, len(sample) // _SAMPLE_ROWS_PER_CENTROID)
    )
    index = MultiIndex.fit(sample, n_centroids, rng)

    ranked_df = nodes.selectExpr("key.a AS rank", "vector")
    return index, max(
        _estimate_borderline_margin(sample, index, config, rng),
        _measure_probe_margin(ranked_df, n_vectors, width, index, config),
    )


def _estimate_borderline_margin(
    sample: np.ndarray,
    index: MultiIndex,
    config: CosineSearchConfig,
    rng: np.random.Generator,
) -> float:
    """Estimate the probe margin needed for synthetic pairs exactly at the threshold.

    One set is perturbed by Gaussian noise. The other is perturbed along differences between sampled
    vectors. Centroids differ in the same directions, so these pairs cross cell boundaries by far more.
    """
    deduplicated = _drop_near_duplicates(sample, config.threshold)
    pair_indices = np.arange(_BORDERLINE_PAIRS)
    base_vectors = deduplicated[pair_indices % len(deduplicated)]
    noise = rng.normal(size=base_vectors.shape)
    differences = np.subtract(*rng.choice(deduplicated, (2, len(base_vectors))))
    margins = [
        index.detours(
            base_vectors,
            _rotate_vectors(base_vectors, directions, config.threshold),
            np.stack([pair_indices] * 2),
        )
        for directions in (noise, differences)
    ]
    return np.quantile(
        margins, config.target_recall, axis=1, method="inverted_cdf"
    ).max()


def _drop_near_duplicates(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Select mutually non-matching vectors so that no cluster dominates the borderline pairs."""
    deduplicated = sample[:0]
    for block in np.array_split(
        sample, len(sample) * _BORDERLINE_PAIRS // _COSINE_BATCH_SIZE + 1
    ):
        matches_earlier = np.tril(
            block @ np.vstack([deduplicated, block]).T >= threshold,
            len(deduplicated) - 1,
        )
        deduplicated = np.vstack([deduplicated, block[~matches_earlier.any(axis=1)]])
        if len(deduplicated) >= _BORDERLINE_PAIRS:
            break
    return deduplicated


def _measure_probe_margin(
    ranked_df: DataFrame,
    n_vectors: int,
    width: int,
    index: MultiIndex,
    config: CosineSearchConfig,
) -> float:
    """Measure the probe margin needed to reach the target recall on brute-force matches.

    Recall is weighted per edge, per query and per component, so a large component neither masks
    misses elsewhere nor has its own misses underweighted.
    """
    parents: dict[int, int] = {}

    def find_root(rank: int) -> int:
        while parents.get(rank, rank) != rank:
            rank = parents[rank]
        return rank

    edges, n_queries = None, 0
    for queries in _iter_query_blocks(ranked_df, n_vectors, config):
        n_queries += len(queries)
        matches = _links_by_brute_force(
            ranked_df, queries, width, index, config.threshold
        )
        for pair in set(zip(matches["query"], matches["anchor"])):
            low, high = sorted(map(find_root, pair))
            parents[high] = low
        edges = pd.concat(
            [
                edges,
                matches.assign(
                    group=matches["query"],
                    rows=_inverse_frequency_weights(matches, "query"),
                ),
            ]
        )
        edges["group"] = edges["group"].map(find_root)
        edges = edges.groupby(["group", "detour"], as_index=False)[["n", "rows"]].sum()
        if edges["group"].nunique() >= config.recall_groups:
            recall_quantile = partial(
                np.quantile, q=config.target_recall, method="inverted_cdf"
            )
            weightings = (
                edges["n"],
                edges["rows"],
                _inverse_frequency_weights(edges, "group"),
            )
            return max(
                recall_quantile(edges["detour"], weights=weights)
                for weights in weightings
            )
    if n_queries < n_vectors:
        log.warning(
            "brute force on %d of %d vectors found %d groups, too few to confirm a recall of %s",
            n_queries,
            n_vectors,
            edges["group"].nunique(),
            config.target_recall,
        )
    return edges["detour"].to_numpy().max(initial=0)


def _inverse_frequency_weights(edges: pd.DataFrame, column: str) -> pd.Series:
    """Return weights that sum to one for each distinct value of `column`."""
    return edges["n"] / edges.groupby(column)["n"].transform("sum")


def _iter_query_blocks(
    ranked_df: DataFrame, n_vectors: int, config: CosineSearchConfig
) -> Iterator[pa.Table]:
    """Yield query blocks of increasing size, ordered by rank (a hash of the vector)."""
    n_remaining = max(
        config.recall_queries,
        config.sample_rows,
        math.ceil(n_vectors / _VECTORS_PER_QUERY),
    )
    remaining_df = ranked_df
    block_size = config.recall_queries
    while n_remaining and len(
        block := remaining_df.orderBy("rank")
        .limit(min(block_size, n_remaining))
        .toArrow()
    ):
        yield block
        remaining_df = ranked_df.where(col("rank") > block["rank"][-1].as_py())
        n_remaining = n_remaining - len(block)
        block_size = min(4 * block_size, _QUERY_BATCH_SIZE)


def _links_by_brute_force(
    ranked_df: DataFrame,
    queries: pa.Table,
    width: int,
    index: MultiIndex,
    threshold: float,
) -> pd.DataFrame:
    """Compare the queries with every vector and count true matches by required probe margin.

    Returns:
        `query` (the query's rank), `detour` (the probe margin, rounded up), `n` (the match count)
        and `anchor` (the minimum rank among the matched vectors and the queries that match them).
        The anchor is therefore a query in the same component, from this block or an earlier one.
    """
    prepare_executors(ranked_df.sparkSession)
    query_ranks = queries["rank"].to_numpy()
    query_vectors = queries["vector"].combine_chunks()

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_matrix = _to_unit_vectors(query_vectors, width)
        query_dims = _vector_dimensions(query_vectors)
        chunk_size = math.ceil(_COSINE_BATCH_SIZE / len(query_matrix))
        totals = []
        for chunk in (
            b[start : start + chunk_size]
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            vectors = _to_unit_vectors(chunk["vector"], width)
            ranks = chunk["rank"].to_numpy()
            is_match = (vectors @ query_matrix.T >= threshold) & (
                ranks[:, None] != query_ranks
            )
            is_match &= _vector_dimensions(chunk["vector"])[:, None] == query_dims
            if not is_match.any():
                continue
            neighbor_idx, query_idx = pairs = np.stack(
                np.divmod(np.flatnonzero(is_match), len(query_matrix))
            )
            matches = {
                "query": query_ranks[query_idx],
                "detour": np.ceil(
                    index.detours(vectors, query_matrix, pairs) / _PROBE_MARGIN_STEP
                )
                * _PROBE_MARGIN_STEP,
                "n": np.ones(len(query_idx), np.int64),
                "anchor": np.minimum(ranks, query_ranks[is_match.argmax(axis=1)])[
                    neighbor_idx
                ],
            }
            totals = (
                pa.Table.from_batches([*totals, pa.record_batch(matches)])
                .group_by(["query", "detour"], use_threads=False)
                .aggregate([("n", "sum"), ("anchor", "min")])
                .rename_columns({"n_sum": "n", "anchor_min": "anchor"})
                .to_batches()
            )
        yield from totals

    return (
        ranked_df.mapInArrow(
            count_matches, "query long, detour double, n long, anchor long"
        )
        .groupBy("query", "detour")
        .agg(F.sum("n").alias("n"), F.min("anchor").alias("anchor"))
        .toArrow()
        .to_pandas()
    )


def _rotate_vectors(
    vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate unit vectors towards `directions` until their similarity to the originals is `cosine`."""
    directions = (
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def _select_probe_cells(
    index: MultiIndex, detour: float, width: int, vectors: pa.Array
) -> pa.Array:
    row_indices, cells = index.cells_within(_to_unit_vectors(vectors, width), detour)
    should_probe = cells >= cells[np.searchsorted(row_indices, row_indices)]
    offsets = np.searchsorted(row_indices[should_probe], np.arange(len(vectors) + 1))
    return pa.ListArray.from_arrays(offsets, cells[should_probe])


def _verify_candidate_pairs(
    threshold: float, hosts: pa.RecordBatch, visitors: pa.RecordBatch
) -> np.ndarray:
    """Return a match mask based on exact cosine similarity.

    Pairs that share a primary cell are compared twice but match only once.
    """
    left_dims = _vector_dimensions(hosts["vector"])
    right_dims = _vector_dimensions(visitors["vector"])
    width = max(left_dims.max(), right_dims.max())
    left = _to_scaled_matrix(hosts["vector"], width)
    right = _to_scaled_matrix(visitors["vector"], width)
    cosines = left @ right.T
    cosines /= np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    is_cross_cell = ~visitors["resident"].to_numpy(zero_copy_only=False)
    is_canonical_pair = is_cross_cell | (
        hosts["node"].to_numpy()[:, None] < visitors["node"].to_numpy()
    )
    return (
        (cosines >= threshold) & is_canonical_pair & (left_dims[:, None] == right_dims)
    )


def _vector_dimensions(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy()


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Build a zero-padded float64 matrix. Power-of-two scaling avoids overflow without rounding."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < _vector_dimensions(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
