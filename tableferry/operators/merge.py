"""Merging row-level inserts, updates and deletes into a target table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from tableferry.catalog.warehouse import Target
from tableferry.errors import LayoutError
from tableferry.functions.partitions import partition_key, format_partition_values
from tableferry.functions.sql import column
from tableferry.operators.arrange import conform_to_schema
from tableferry.operators.load import prepare_target, with_key_bucket
from tableferry.operators.manifest import build_manifest
from tableferry.operators.positions import POSITION, AppliedPositions
from tableferry.operators.rebuild import recover_rebuild
from tableferry.operators.rewrite import is_finished, rewrite_partitions, rewrite_whole
from tableferry.operators.selection import PartitionGroup, map_partition_groups
from tableferry.plans.spec import Run
from tableferry.scratch import ScratchDir

# Tombstone column in a change batch: true for deletes, false for inserts and updates.
DELETED = "_deleted"

# Supported change types. Log rows with any other type are ignored.
CHANGE_KINDS = ("insert", "update", "delete")


@dataclass(frozen=True)
class ChangeLogSpec:
    """The key and metadata columns of a CDC log whose other columns hold the full after-image.

    Attributes:
        key: The table's primary key.
        position: The sequence column that orders the changes to a key; higher is later.
        kind: The change type column, holding one of `CHANGE_KINDS`.
    """

    key: tuple[str, ...]
    position: str = "change_id"
    kind: str = "change_type"

    def deciding(self, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the latest change for each key, with `columns` and the `DELETED` flag.

        Uses an aggregate rather than a window so that hot keys are partially aggregated within
        each task before the shuffle.
        """
        change_type = column(self.kind)
        change = struct(*map(column, columns), (change_type == "delete").alias(DELETED))
        return (
            changes.filter(change_type.isin(*CHANGE_KINDS))
            .groupBy(*map(column, self.key))
            .agg(max_by(change, column(self.position)).alias("_change"))
            .select("_change.*")
        )


def apply_changes(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply `changes` to `df`. They must have its columns plus `DELETED`, and one row per key."""
    unchanged = df.join(changes, list(key), "left_anti")
    return (
        changes.filter(~col(DELETED))
        .select(*map(column, df.columns))
        .unionByName(unchanged)
    )


def merge_log(
    target: Target, changes: DataFrame, log_spec: ChangeLogSpec, run: Run
) -> None:
    """Apply a change log to an existing target.

    Handles out-of-order and duplicate changes, both within and across calls: the last applied
    position of each key is stored in a companion table until a full load replaces the target.
    """
    recover_rebuild(target.table)
    columns = target.read().columns
    positions = AppliedPositions(target, log_spec.key)
    changes = with_key_bucket(changes, target.layout).withColumn(
        POSITION, column(log_spec.position)
    )
    schema = prepare_target(target, changes.select(*map(column, columns)).schema).schema
    with ScratchDir(target.table.spark) as scratch:
        latest_changes = log_spec.deciding(changes, [*columns, POSITION])
        pending_changes = scratch.store(
            positions.newer(
                latest_changes, _find_affected_buckets(target, changes, log_spec.key)
            )
        )
        if is_finished(target, run):
            if pending_changes.isEmpty():
                return
            # The log may have grown since the run finished. Merge under a new run so that
            # positions are never saved for unapplied changes.
            run = Run(run.day)
        _merge_materialized(
            target, _conform_changes(pending_changes, schema), log_spec.key, run
        )
        # Save positions last, so a retry after a failure here reprocesses the same changes.
        positions.remember(pending_changes)


def merge(target: Target, changes: DataFrame, key: Sequence[str], run: Run) -> None:
    """Merge `changes` (one full row per key, plus `DELETED`) and record the rewritten partitions.

    Only partitions whose contents change are rewritten, and those left empty are dropped. Finding
    them requires a scan of the target's keys, limited to the affected buckets in a bucketed layout.
    An unpartitioned target is rebuilt. `key` must be unique and non-null.
    """
    changes = with_key_bucket(changes, target.layout)
    schema = prepare_target(target, changes.drop(DELETED).schema).schema
    if is_finished(target, run):
        return
    with ScratchDir(target.table.spark) as scratch:
        _merge_materialized(
            target, scratch.store(_conform_changes(changes, schema)), key, run
        )


def _conform_changes(changes: DataFrame, schema: StructType) -> DataFrame:
    return conform_to_schema(changes, schema.toNullable().add(DELETED, "boolean"))


def _merge_materialized(
    target: Target, changes: DataFrame, key: Sequence[str], run: Run
) -> None:
    """Merge changes that are already conformed to the target schema and materialized to files.

    Spark therefore knows their size and broadcasts them only if they are small enough.
    """
    stored = _find_affected_buckets(target, changes, key).select(
        target.table.read_for_rewrite()
    )
    merged = apply_changes(stored, changes, key)
    partition_columns = target.layout.partition_columns
    if not partition_columns:
        rewrite_whole(target, None if changes.isEmpty() else merged, run)
        return
    with ScratchDir(target.table.spark) as scratch:
        affected_partitions = scratch.store(
            _find_affected_partitions(stored, changes, key, partition_columns)
        )
        find_changed = partial(_find_changed_partitions, stored, changes, key)
        changed_partitions = map_partition_groups(
            scratch,
            affected_partitions.filter("_same_keys"),
            partition_columns,
            find_changed,
        )
        partitions_to_rewrite = affected_partitions.filter(
            "NOT _same_keys"
        ).unionByName(
            affected_partitions.join(
                changed_partitions, list(partition_columns), "left_semi"
            )
        )
        rewrite_partitions(target, merged, partitions_to_rewrite, run)


def _find_affected_buckets(
    target: Target, changes: DataFrame, key: Sequence[str]
) -> PartitionGroup:
    """Collect the key buckets affected by `changes`. The layout's bucket count bounds the result."""
    buckets = target.layout.buckets
    if not buckets:
        return PartitionGroup((), [()])
    if not set(buckets.key) <= set(key):
        raise LayoutError(
            f"{target.name} has buckets by {buckets.key}, not by its key {key}"
        )
    bucket_columns = [buckets.column]
    return PartitionGroup(
        bucket_columns,
        changes.select(*format_partition_values(bucket_columns)).distinct().collect(),
    )


def _find_affected_partitions(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    partition_columns: Sequence[str],
) -> DataFrame:
    """Find the partitions affected by `changes`, using only the key and partition columns.

    Returns:
        One row per partition: its formatted values, `n_rows` after the merge, and `_same_keys`,
        which is true if its set of keys is unchanged.
    """
    partition_values = format_partition_values(partition_columns)
    is_upsert = ~col(DELETED)
    destination = when(is_upsert, partition_key(partition_columns)).alias(
        "_destination"
    )
    row_status = (
        when(isnull(DELETED), "kept")
        .when(col("_destination") == partition_key(partition_columns), "replaced")
        .otherwise("lost")
    )
    n_unchanged, n_replaced, n_removed, n_upserted = (
        count_if(col("_fate") == status)
        for status in ("kept", "replaced", "lost", "arriving")
    )
    return (
        stored.join(
            changes.select(*map(column, key), DELETED, destination), list(key), "left"
        )
        .select(*partition_values, row_status.alias("_fate"))
        .union(changes.filter(is_upsert).select(*partition_values, lit("arriving")))
        .groupBy(*map(column, partition_columns))
        .agg(
            (n_unchanged + n_upserted).alias("n_rows"),
            ((n_removed == 0) & (n_upserted == n_replaced)).alias("_same_keys"),
            (n_removed + n_upserted).alias("_n_changes"),
        )
        .filter("_n_changes > 0")
    )


def _find_changed_partitions(
    stored: DataFrame, changes: DataFrame, key: Sequence[str], group: PartitionGroup
) -> DataFrame:
    """Find the partitions in `group` where an update changes at least one column value.

    This full-row comparison is needed only for partitions whose set of keys is unchanged.
    """
    values = struct(
        *(column(name) for name in stored.columns if name not in group.columns)
    )
    upserts = group.select(changes.filter(~col(DELETED)))
    new_values = upserts.select(*map(column, key), values.alias("_new"))
    changed_rows = (
        group.select(stored).join(new_values, list(key)).filter(values != col("_new"))
    )
    return build_manifest(changed_rows, group.columns)
