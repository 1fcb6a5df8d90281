"""Connected components for graphs that may contain long chains and high-degree nodes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from tableferry.scratch import ScratchDir, materialize

# Number of Arrow batches a task processes at once: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(
    edges_df: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Label each `node` of an undirected graph with a representative node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the lowest-hash node that is locally reachable. This shrinks the graph by at least a
    constant factor, so even long chains converge in few iterations. Each iteration is materialized
    in the shared scratch directory.

    Args:
        edges_df: Edges with non-null columns `a` and `b`, both strings or both integers.
        scratch: Storage for intermediate results. If given, the result is valid only while it is open.
    """
    if scratch is None:
        with ScratchDir(edges_df.sparkSession) as temp_scratch:
            return materialize(connected_components(edges_df, temp_scratch))

    mappings = []
    edges_df = scratch.store(edges_df.select("a", "b").distinct())
    for seed in count():
        representatives_df = scratch.store(_find_representatives(edges_df, seed))
        mappings.append(representatives_df)
        edges_df = scratch.store(_contract_edges(edges_df, representatives_df))
        if edges_df.isEmpty():
            break

    labels_df = mappings.pop()
    for representatives_df in reversed(mappings):
        labels_df = representatives_df.join(
            labels_df.toDF("leader", "later"), "leader", "left"
        ).select("node", coalesce("later", "leader").alias("leader"))
    return labels_df.toDF("node", "component")


def _find_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single chunk of edges.

    The candidates always include its neighbours, and cover more of its component as the graph shrinks.
    """

    # Nested so that it is serialized with the tasks and executors do not need this package.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
            node_indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[node_indices] = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
            hash_order = np.argsort(hashes)
            pairs = np.argsort(hash_order)[node_indices].reshape(2, -1)

            roots = np.arange(len(hashes))
            while (roots[pairs[0]] != roots[pairs[1]]).any():
                np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]

            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes.take(roots),
                    "hash": hashes[hash_order][roots],
                }
            )

    node_type = edges_df.schema["a"].dataType.simpleString()
    return (
        edges_df.withColumns(
            {
                f"hash_{endpoint}": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(
            find_local_roots, f"node {node_type}, leader {node_type}, hash bigint"
        )
        .groupBy("node")
        .agg(min_by("leader", "hash").alias("leader"))
    )


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    """Return edges between distinct representatives. AQE handles join skew on high-degree nodes."""
    return (
        edges_df.join(representatives_df.toDF("a", "x"), "a")
        .join(representatives_df.toDF("b", "y"), "b")
        .filter("x != y")
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .distinct()
    )
