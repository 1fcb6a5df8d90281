"""Tiled similarity join within index cells, and grouping of matches into connected components.

Every row in a cell (the probe side) is compared with the cell's `resident` rows (the build side).
Skewed cells are split into bounded-size tiles and distributed across tasks, so nothing is capped or
dropped. Each tile emits one row per matched node rather than the matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tableferry.llm.columns import prepare_executors
from tableferry.operators.components import connected_components
from tableferry.scratch import ScratchDir

# Takes a tile's build and probe rows and returns a boolean matrix of pairwise matches.
Matcher = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

_PROBE_TO_BUILD_RATIO = 4


def find_edges_in_tiles(
    cell_members: DataFrame, matcher: Matcher, tile_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Compare every row in a cell exactly once with each build-side row of that cell.

    Args:
        cell_members: Long columns `cell` and `node`, a boolean `resident` marking the build side,
            and any columns `matcher` needs. An optional `copies` column gives the number of rows
            each node represents (default 1).
        tile_rows: Approximate maximum build rows per tile. The probe side is four times as large.

    Returns:
        For each tile and each matched `node` in it: `leader`, the representative of its connected
        component within the tile, and `n_links`, its match count weighted by `copies`.
    """
    prepare_executors(cell_members.sparkSession)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in _rebatch_by_tile(batches):
            summaries = [
                _summarise_edges(*sides, matcher(*sides))
                for sides in _split_build_and_probe(batch, starts)
            ]
            if summaries:
                yield pa.record_batch(
                    list(np.hstack(summaries)), ["node", "leader", "n_links"]
                )

    tiles = _assign_tiles(cell_members, tile_rows, scratch)
    return scratch.store(
        tiles.repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
        .mapInArrow(compare_tiles, "node long, leader long, n_links long")
    )


def with_component_min(
    nodes: DataFrame, tile_edges: DataFrame, column: str, scratch: ScratchDir
) -> DataFrame:
    """Replace `column` in `nodes` with its minimum per connected component of `tile_edges`."""
    edges = tile_edges.filter("node != leader").selectExpr("node AS a", "leader AS b")
    components = scratch.store(
        connected_components(edges, scratch).join(nodes.select("node", column), "node")
    )
    # Materialize so that both join inputs are plain scans and a skewed component can be split.
    component_mins = scratch.store(
        components.groupBy("component").agg(F.min(column).alias("least"))
    )
    node_mins = components.join(component_mins, "component").select("node", "least")
    return (
        nodes.join(node_mins, "node", "left")
        .withColumn(column, coalesce("least", column))
        .drop("least")
    )


def _assign_tiles(
    cell_members: DataFrame, tile_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Split each skewed cell into a grid of tiles.

    Each build row is replicated across one grid row, and each probe row down one grid column.
    """
    grids = scratch.store(
        cell_members.groupBy("cell")
        .agg(
            ceil(count_if("resident") / tile_rows).alias("height"),
            ceil(count("*") / (_PROBE_TO_BUILD_RATIO * tile_rows)).alias("width"),
        )
        .filter("height > 1 OR width > 1")
    )
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    grid_row = _salted_bucket("row", height)
    grid_column = _salted_bucket("column", width)
    probe_tiles = sequence(grid_column, grid_column + (height - 1) * width, width)
    build_tiles = sequence(grid_row * width, grid_row * width + width - 1)
    tiles = when(col("resident"), array_union(probe_tiles, build_tiles)).otherwise(
        probe_tiles
    )
    return (
        cell_members.join(grids, "cell", "left")
        .filter(height > 0)
        .withColumn("tile", explode(tiles))
        .withColumn("hosts", col("resident") & (floor(col("tile") / width) == grid_row))
        .withColumn("visits", col("tile") % width == grid_column)
        .drop("height", "width")
    )


def _salted_bucket(salt: str, n_buckets: Column) -> Column:
    return pmod(xxhash64(lit(salt), "node"), n_buckets)


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each with its tile start offsets."""
    remainder = None
    for batch in batches:
        if remainder is not None:
            batch = pa.concat_batches([remainder, batch])
        key_changes = np.diff(batch["cell"]) | np.diff(batch["tile"])
        starts = np.concatenate([[0], np.flatnonzero(key_changes) + 1])
        remainder = batch[starts[-1] :]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts[:-1]
    if remainder is not None:
        yield remainder, np.array([0])


def _split_build_and_probe(
    batch: pa.RecordBatch, starts: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the build and probe rows of each tile that has candidate pairs."""
    bounds = np.append(starts, len(batch))
    build = batch.filter(batch["hosts"])
    probe = batch.filter(batch["visits"])
    build_offsets, probe_offsets = (
        np.concatenate(
            [[0], np.cumsum(batch[side_flag].to_numpy(zero_copy_only=False))]
        )[bounds]
        for side_flag in ("hosts", "visits")
    )
    has_pairs = (
        (np.diff(bounds) > 1)
        & (np.diff(build_offsets) > 0)
        & (np.diff(probe_offsets) > 0)
    )
    for tile in np.flatnonzero(has_pairs):
        yield (
            build[build_offsets[tile] : build_offsets[tile + 1]],
            probe[probe_offsets[tile] : probe_offsets[tile + 1]],
        )


def _summarise_edges(
    build: pa.RecordBatch, probe: pa.RecordBatch, matches: np.ndarray
) -> np.ndarray:
    """Return a 3-row array of a tile's matched nodes, their component roots and match counts."""
    build_mask = matches.any(axis=1)
    probe_mask = matches.any(axis=0)
    if not build_mask.any():
        return np.empty((3, 0), np.int64)
    matches = matches[build_mask][:, probe_mask]
    nodes = np.concatenate(
        [build["node"].to_numpy()[build_mask], probe["node"].to_numpy()[probe_mask]]
    )
    n_matches = np.concatenate(
        [
            matches @ _duplicate_counts(probe)[probe_mask],
            _duplicate_counts(build)[build_mask] @ matches,
        ]
    )

    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes), dtype=np.int32)
    while True:
        build_roots, probe_roots = np.split(roots[node_indices], [len(matches)])
        min_neighbour_roots = np.concatenate(
            [
                np.where(matches, probe_roots, len(roots)).min(axis=1),
                np.where(matches, build_roots[:, None], len(roots)).min(axis=0),
            ]
        )
        if (min_neighbour_roots >= roots[node_indices]).all():
            return np.stack([nodes, unique_nodes[roots[node_indices]], n_matches])
        np.minimum.at(roots, roots[node_indices], min_neighbour_roots)
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _duplicate_counts(batch: pa.RecordBatch) -> np.ndarray:
    if "copies" in batch.schema.names:
        return batch["copies"].to_numpy()
    return np.ones(len(batch), np.int64)
