"""Compact partitions that have accumulated too many files from appends."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tableferry.catalog.table import Table
from tableferry.functions.partitions import format_partition_path
from tableferry.operators.arrange import repartition_for_write
from tableferry.operators.rebuild import rebuild, recover_rebuild
from tableferry.operators.selection import PartitionGroup, iter_partition_groups
from tableferry.plans.spec import MAX_FILES


def compact(
    table: Table,
    max_files: int = MAX_FILES,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Rewrite only the partitions that have more than `max_files` data files.

    Files are sized as in a regular load: one for a small partition and up to `max_files` for a large
    one. Concurrent writes to the table are not allowed. Files are listed one partition group at a
    time, and only those being rewritten are opened.

    Args:
        condense: A transformation applied to complete partitions before they are rewritten.

    Returns:
        The number of partitions rewritten. An unpartitioned table counts as one.
    """
    if max_files < 1:
        raise ValueError(f"max_files must be at least 1, not {max_files}")
    recover_rebuild(table)
    df = table.read_for_rewrite()
    partition_cols = table.describe().partition_columns
    if not partition_cols:
        if len(df.inputFiles()) <= max_files:
            return 0
        rebuild(
            table,
            repartition_for_write(condense(df), partition_cols, max_files),
            partition_cols,
        )
        return 1

    n_rewritten = 0
    for group in iter_partition_groups(
        table.partitions(partition_cols), partition_cols
    ):
        fragmented = _find_fragmented_partitions(group, df, max_files)
        if fragmented.partitions:
            table.overwrite_partitions(
                repartition_for_write(
                    condense(fragmented.select(df)), partition_cols, max_files
                )
            )
            n_rewritten += len(fragmented.partitions)
    return n_rewritten


def _find_fragmented_partitions(
    group: PartitionGroup, df: DataFrame, max_files: int
) -> PartitionGroup:
    """Return the partitions in `group` for which `df` has more than `max_files` input files."""
    partition_segments = slice(-len(group.columns) - 1, -1)
    paths = map(unquote, group.select(df).inputFiles())
    file_counts = Counter(
        "/".join(path.split("/")[partition_segments]) for path in paths
    )
    fragmented = [
        values
        for values in group.partitions
        if file_counts[
            format_partition_path(dict(zip(group.columns, values, strict=True)))
        ]
        > max_files
    ]
    return PartitionGroup(group.columns, fragmented)
