"""Consistent, lock-free snapshots of tables under concurrent writes.

Parallel connections each read the table at a different point in time, so the raw copy may be
inconsistent. It is reconciled with the table's change log, following the DBLog paper (Andreakis and
Papapanagiotou, 2020):

1. Record the log position (the low watermark).
2. Copy the table in parallel key ranges.
3. Record the log position again (the high watermark).
4. Apply the changes between the two watermarks to the copy.

Rows that changed in that window get their latest logged state, and all other rows were unchanged
throughout. The result is therefore the exact table state at the high watermark, provided that each
change is logged by the transaction that makes it, and that positions become visible in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.sql import column
from tableferry.operators.merge import ChangeLogSpec, apply_changes
from tableferry.scratch import ScratchDir
from tableferry.sources.jdbc import N_RANGES, JdbcTable
from tableferry.sources.ranges import even_cuts


@dataclass(frozen=True)
class TableSnapshot:
    """A table's rows as of log `position` (inclusive), which is `None` if the log is empty."""

    rows: DataFrame
    position: int | None


@contextmanager
def consistent_snapshot(
    spark: SparkSession,
    table: JdbcTable,
    changes: JdbcTable,
    log: ChangeLogSpec,
    n_ranges: int = N_RANGES,
    read: Callable[[JdbcTable], DataFrame] | None = None,
) -> Iterator[TableSnapshot]:
    """Yield a point-in-time snapshot of `table`, readable until the `with` block exits.

    The copy is materialized in scratch storage before the high watermark is read. Tasks retried
    after executor loss therefore read those files, never a source table that has since changed.

    Args:
        log: Describes the columns of `changes`. The position column must be an integer.
        read: Custom reader for `table`. Defaults to a range-partitioned read on the first key
            column, which must be an integer.
    """
    with ScratchDir(spark) as scratch:
        bounds_before = changes.bounds(spark, log.position)
        source_df = read(table) if read else table.snapshot(spark, log.key[0], n_ranges)
        raw_df = scratch.store(source_df)
        bounds_after = changes.bounds(spark, log.position)
        if bounds_after is None:
            yield TableSnapshot(raw_df, None)
            return

        start = bounds_before[1] + 1 if bounds_before else bounds_after[0]
        end = bounds_after[1]
        log_df = changes.read_ranges(
            spark, log.position, even_cuts(start, end, n_ranges)
        )
        concurrent_changes_df = log_df.filter(column(log.position).between(start, end))
        latest_changes_df = scratch.store(
            log.deciding(concurrent_changes_df, raw_df.columns)
        )
        yield TableSnapshot(apply_changes(raw_df, latest_changes_df, log.key), end)
