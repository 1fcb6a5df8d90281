"""Rewrite selected partitions of a target, leaving the others unchanged."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tableferry.catalog.properties import STORED_RUN
from tableferry.catalog.warehouse import Target
from tableferry.functions.sql import column
from tableferry.operators.arrange import repartition_for_write
from tableferry.operators.manifest import build_manifest
from tableferry.operators.partitions import drop_listed_partitions
from tableferry.operators.rebuild import rebuild
from tableferry.operators.selection import (
    PartitionGroup,
    map_partition_groups,
    iter_partition_groups,
)
from tableferry.plans.spec import Run
from tableferry.scratch import ScratchDir


def rewrite_partitions(
    target: Target, df: DataFrame, changed_partitions: DataFrame, run: Run
) -> None:
    """Overwrite `changed_partitions` with their rows from `df` and record them in the ledger.

    The partitions are first logged to a journal table. On a retry, those already rewritten no
    longer appear as changed, so the journal is what shows that they still need to be recorded.

    Args:
        df: All rows that the target should contain. May read from the target itself.
        changed_partitions: A manifest of the partitions' new contents. Empty ones are dropped.
    """
    table = target.table
    columns = target.layout.partition_columns
    tags = {"run": lit(target.stamp(run)), "attempt": lit(uuid4().hex)}
    entries = changed_partitions.select(
        struct(*map(column, columns), "n_rows").alias("entry")
    )
    entries = entries.withColumns(tags)
    journal = table.companion("journal")
    if not journal.exists():
        journal.create(entries.schema)
    journal.append(entries)

    def read_journal_entries(tag: str) -> DataFrame:
        return journal.read().filter(col(tag) == tags[tag]).select("entry.*")

    changed_partitions = read_journal_entries("attempt")
    for group in iter_partition_groups(
        changed_partitions.filter("n_rows > 0"), columns
    ):
        group_df = repartition_for_write(
            group.select(df),
            columns,
            target.policy.max_files,
            group.select(changed_partitions),
        )
        table.overwrite_partitions(group_df)
    drop_listed_partitions(
        table, changed_partitions.filter("n_rows = 0").drop("n_rows")
    )

    record_partitions(
        target, read_journal_entries("run").drop("n_rows").distinct(), run
    )
    journal.drop()


def rewrite_whole(target: Target, df: DataFrame | None, run: Run) -> None:
    """Overwrite an unpartitioned target with `df` (`None` if unchanged) and record any rewrite."""
    table, run_stamp = target.table, target.stamp(run)
    if df is not None:
        rebuild(
            table,
            repartition_for_write(df, (), target.policy.max_files),
            (),
            {STORED_RUN: run_stamp},
        )
    # A retry may find no changes even though the table was rewritten and not yet recorded.
    if table.describe().properties.get(STORED_RUN) == run_stamp:
        target.record(build_manifest(target.read(), ()), run)


def record_partitions(
    target: Target, partitions: DataFrame, run: Run, df: DataFrame | None = None
) -> None:
    """Record the `partitions` that have rows in `df`, which defaults to the target's data."""
    columns, df = target.layout.partition_columns, target.read() if df is None else df

    def build_group_manifest(group: PartitionGroup) -> DataFrame:
        return build_manifest(group.select(df), columns)

    with ScratchDir(target.table.spark) as scratch:
        target.record(
            map_partition_groups(scratch, partitions, columns, build_group_manifest),
            run,
        )


def is_finished(target: Target, run: Run) -> bool:
    """Return whether the run is in the ledger and, if so, drop any journal it left behind."""
    if not target.is_recorded(run):
        return False
    journal = target.table.companion("journal")
    if (
        journal.exists()
        and journal.read().filter(col("run") != target.stamp(run)).isEmpty()
    ):
        journal.drop()
    return True
