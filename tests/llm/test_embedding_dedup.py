"""Tests for multi-index embedding deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tableferry.llm import queries
from tableferry.llm.embedding_dedup import CosineSearchConfig, group_similar_embeddings
from tableferry.llm.multi_index import MultiIndex
from tests.llm.samples import component_min_ids
from tests.support import collect_row_counts, make_row_counts, make_df

# In each half of a vector, a few components carry most of the variance.
UNEVEN_SPREAD = np.tile(np.where(np.arange(64) < 4, 1, 0.1), 2)


def make_vectors_df(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", *rows).repartition(3)
    return df.withColumns(
        dict.fromkeys(["key", "vector", "n_links", "kept"], lit("theirs"))
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def make_vectors_at_cosines(
    vectors: np.ndarray,
    cosines: np.ndarray,
    rng: np.random.Generator,
    spread: np.ndarray | float = 1.0,
) -> np.ndarray:
    orthogonal = spread * rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_skewed_vectors(n_pairs: int, pair_spread: np.ndarray) -> list[np.ndarray]:
    """Generate similar pairs, 4,000 near-duplicates of one vector, and 16,000 unrelated vectors."""
    rng = np.random.default_rng(4)
    dim = len(UNEVEN_SPREAD)
    base_vectors = l2_normalize(
        UNEVEN_SPREAD * rng.normal(size=(n_pairs + 16_001, dim))
    )
    anchors, centroid, singletons = np.split(base_vectors, [n_pairs, n_pairs + 1])
    neighbours = make_vectors_at_cosines(
        anchors, rng.uniform(0.951, 0.96, n_pairs), rng, pair_spread
    )
    cluster = centroid + 0.001 * rng.normal(size=(4000, dim))
    return [np.vstack([anchors, neighbours]), cluster, singletons]


def count_edges(spark, vectors: np.ndarray, config: CosineSearchConfig) -> np.ndarray:
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    return np.array(
        [row.n_links for row in sorted(group_similar_embeddings(df, config).collect())]
    )


@pytest.mark.parametrize("detour", [0, 3, 1000])
def test_traversal_visits_exactly_the_cells_within_margin_nearest_first(detour):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(50, 7))
    index = MultiIndex.fit(points, 5, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )

    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert list(zip(*index.cells_within(points, detour))) == [
        (point_idx, cell)
        for point_idx, row in enumerate(distances)
        for cell in row.argsort()
        if row[cell] <= row.min() + detour
    ]


def test_pair_detour_is_measured_from_lower_to_higher_cell_id():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(50, 7))
    pairs = rng.integers(25, size=(2, 200))
    index = MultiIndex.fit(points, 5, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    detours = index.detours(points[:25], points[25:], pairs)

    pair_distances = (
        sorted(distances[[left, 25 + right]], key=np.argmin) for left, right in pairs.T
    )
    assert detours == pytest.approx(
        [low[high.argmin()] - low.min() for low, high in pair_distances]
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            anchors,
            3 * make_vectors_at_cosines(anchors, rng.uniform(0.945, 0.96, 1500), rng),
        ]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)

    groups_df = group_similar_embeddings(
        make_vectors_df(spark, enumerate(vectors.tolist())),
        CosineSearchConfig(cell_rows=2),
    )

    degrees = np.array([row.n_links for row in sorted(groups_df.collect())])
    assert (degrees <= expected).all()
    assert degrees.sum() >= 0.97 * expected.sum() > 1500


@pytest.mark.parametrize(
    ("n_pairs", "spread"),
    [(100, UNEVEN_SPREAD), (400, UNEVEN_SPREAD**4)],
    ids=["differing as the vectors do", "differing along the main axes"],
)
def test_finds_rare_anisotropic_pairs_alongside_large_cluster(spark, n_pairs, spread):
    pairs, cluster, singletons = make_skewed_vectors(n_pairs, spread)
    vectors = np.vstack([pairs, cluster, singletons])
    expected = (pairs @ l2_normalize(vectors).T >= 0.95).sum(axis=1) - 1

    degrees = count_edges(spark, vectors, CosineSearchConfig())

    pair_degrees, cluster_degrees, _ = np.split(
        degrees, [len(pairs), len(pairs) + len(cluster)]
    )
    assert (pair_degrees <= expected).all()
    assert pair_degrees.sum() >= 0.97 * expected.sum()
    assert (cluster_degrees == len(cluster) - 1).all()


def test_finds_pairs_and_warns_when_too_few_to_estimate_recall(spark, caplog):
    pairs, *others = make_skewed_vectors(100, UNEVEN_SPREAD)
    vectors = np.vstack([pairs, *others])
    expected = (pairs @ l2_normalize(vectors).T >= 0.95).sum(axis=1) - 1

    degrees = count_edges(spark, vectors, CosineSearchConfig(sample_rows=1000))

    assert degrees[: len(pairs)].sum() >= 0.97 * expected.sum()
    assert "1010 of 20200 vectors" in caplog.text


def test_large_cluster_and_long_chain_are_counted_and_merged_across_tiles(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=16) + 0.12 * rng.normal(size=(200, 16))
    chain = np.zeros((25, 16))
    chain[:, 0], chain[:, 15] = np.cos(np.arange(25) / 5), np.sin(np.arange(25) / 5)
    singletons = rng.normal(size=(99, 16))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[[0] * 60], chain, singletons])
    )
    ids = list(range(len(vectors)))
    adjacency = brute_force_adjacency(vectors)

    config = CosineSearchConfig(target_recall=1, cell_rows=30, tile_rows=8)
    groups_df = group_similar_embeddings(
        make_vectors_df(spark, zip(ids, vectors.tolist())), config
    )

    component_ids = component_min_ids(ids, adjacency)
    is_representative = np.equal(ids, component_ids)
    assert collect_row_counts(groups_df) == make_row_counts(
        *zip(ids, adjacency.sum(axis=1), component_ids, is_representative)
    )


def test_zero_and_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    similar_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
    ]
    unmatched_rows = [(22, [-1.0, 0.0]), (23, [1.0]), (24, [1.0, 0.0, 0.0])]

    groups_df = group_similar_embeddings(
        make_vectors_df(
            spark, [*enumerate(invalid_vectors), *similar_rows, *unmatched_rows]
        )
    )

    assert collect_row_counts(groups_df) == make_row_counts(
        *(
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 22, 23, 24]
        ),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows),
    )


def test_corpus_groups_match_brute_force(spark, corpus_dir, corpus_column):
    embeddings_by_id = corpus_column("embeddings", "embedding")
    adjacency = brute_force_adjacency(np.array(list(embeddings_by_id.values())))

    groups_df = queries.embedding_near_duplicates(spark, corpus_dir)

    expected = zip(
        embeddings_by_id,
        adjacency.sum(axis=1),
        component_min_ids(list(embeddings_by_id), adjacency),
    )
    assert collect_row_counts(
        groups_df, "vec_id", "n_links", "component_id"
    ) == make_row_counts(*expected)


def test_empty_input_produces_no_rows(spark):
    assert group_similar_embeddings(make_vectors_df(spark, [])).isEmpty()
