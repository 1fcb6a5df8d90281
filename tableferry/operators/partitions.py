"""Dropping, registering and repairing the partitions of a table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, when

from tableferry.catalog.table import Partition, Table
from tableferry.errors import LoadError
from tableferry.functions.partitions import (
    format_partition_path,
    format_partition_values,
)
from tableferry.scratch import ScratchDir

# Maximum number of partitions per ALTER TABLE statement.
PARTITIONS_PER_STATEMENT = 200


def drop_partitions(table: Table, df: DataFrame) -> None:
    """Drop every partition that appears in `df` and delete its directory.

    Partitions that do not exist are ignored, so the operation is idempotent.
    """
    partition_columns = table.describe().partition_columns
    with ScratchDir(table.spark) as scratch:
        drop_listed_partitions(
            table,
            scratch.store(
                df.select(*format_partition_values(partition_columns)).distinct()
            ),
        )


def drop_listed_partitions(table: Table, partitions: DataFrame) -> None:
    """Drop `partitions`, given as one row of formatted partition values per partition."""
    for batch in _batch_partitions(partitions):
        if table.in_hive_metastore:
            batch = [
                partition
                for partition in batch
                if _is_safe_to_drop(table, partition, partitions)
            ]
        if batch:
            table.drop_partitions(batch)


def register_partitions(table: Table, df: DataFrame) -> None:
    """Register every partition that appears in `df` at its directory under the table location.

    Data files and already registered partitions are left unchanged.
    """
    info = table.describe()
    for batch in _batch_partitions(
        df.select(*format_partition_values(info.partition_columns)).distinct()
    ):
        table.add_partitions(batch, info.location)


def repair(table: Table) -> DataFrame:
    """Sync the catalog's partition list with the partition directories in storage.

    Returns:
        Every partition registered before or after the repair, with an `action` of `added`,
        `dropped` or `kept`.
    """
    partition_columns = list(table.describe().partition_columns)
    before = table.partitions(partition_columns).withColumn("_before", lit(True))
    table.sync_partitions()
    after = table.partitions(partition_columns).withColumn("_after", lit(True))
    action = when(isnull("_before"), "added").when(isnull("_after"), "dropped")
    changes = before.join(after, partition_columns, "full").withColumn(
        "action", action.otherwise("kept")
    )
    return changes.drop("_before", "_after")


def _batch_partitions(partitions: DataFrame) -> Iterator[Sequence[Partition]]:
    """Stream partitions in statement-sized batches without collecting them all on the driver."""
    rows = partitions.toLocalIterator(prefetchPartitions=True)
    return batched((row.asDict() for row in rows), PARTITIONS_PER_STATEMENT)


def _is_safe_to_drop(
    table: Table, partition: Partition, partitions_to_drop: DataFrame
) -> bool:
    """Check that dropping `partition` will not also drop unrelated partitions.

    The Hive metastore treats a dot as a single-character wildcard, so dropping `a.b` also drops
    `a_b`. For values containing a dot, return false if the partition does not exist, and raise
    `LoadError` if it matches any partition outside `partitions_to_drop`.
    """
    if not any("." in value for value in partition.values()):
        return True
    if not table.has_partition(partition):
        return False
    matched = table.partitions(partitions_to_drop.columns, under=partition)
    if not matched.join(
        partitions_to_drop, partitions_to_drop.columns, "left_anti"
    ).isEmpty():
        raise LoadError(
            f"dropping {format_partition_path(partition)} from {table.identifier} would make the "
            "metastore drop partitions with similar names too"
        )
    return True
