"""Protecting readers from bad data: quarantining incomplete snapshots and rolling back loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tableferry.catalog.properties import STORED_RUN, UNDOABLE_RUN
from tableferry.catalog.table import Table
from tableferry.catalog.warehouse import Target
from tableferry.errors import LoadError
from tableferry.operators.load import (
    recover_and_describe,
    load,
    store,
    with_layout_columns,
)
from tableferry.operators.manifest import build_manifest
from tableferry.operators.rebuild import restore_previous
from tableferry.plans.spec import Layout, Policy, Run

# Partition column of the quarantine table: the run date of the quarantined snapshot.
HELD_ON = "held_on"


class _IncompleteSnapshotError(Exception):
    """Raised to abort a load whose staged snapshot has too few rows."""


def publish_if_complete(
    target: Target,
    snapshot: DataFrame,
    quarantine: Table,
    run: Run,
    min_ratio: float = 0.5,
) -> bool:
    """Load `snapshot` unless its row count is below `min_ratio` of the target's row count.

    Both counts come from the footers of the written files, before the new rows become visible to
    readers. A rejected snapshot leaves the target and the ledger unchanged, so it never becomes the
    baseline for the next check. It is written in full to `quarantine`, partitioned by run date.

    Returns:
        Whether the snapshot was published.
    """

    def check_row_count(staged_df: DataFrame) -> None:
        if (
            target.table.exists()
            and staged_df.count() < min_ratio * target.read().count()
        ):
            raise _IncompleteSnapshotError

    try:
        load(target, snapshot, run, check_row_count)
    except _IncompleteSnapshotError:
        layout = Layout.by_load_date(HELD_ON)
        policy = Policy(target.policy.max_files, True)
        quarantine_target = replace(
            target, table=quarantine, layout=layout, policy=policy
        )
        df = with_layout_columns(snapshot, layout, run)
        store(quarantine_target, recover_and_describe(quarantine), df, [run.day])
        return False
    return True


def rollback_load(target: Target, run: Run) -> None:
    """Restore the data, schema and partitions that `run` replaced, and record the rollback.

    No source is read and no files are copied. Safe to retry: calling this again only completes an
    interrupted rollback.

    Raises:
        LoadError: `run` is not the latest load, or it did not retain the previous table; see
            `Policy.keep_previous`.
    """
    rollback_run = Run(run.day, f"undo-{run.name}")
    info = recover_and_describe(target.table)
    if target.is_recorded(rollback_run):
        return
    properties = info.properties if info else {}
    if properties.get(STORED_RUN) != target.stamp(rollback_run):
        is_latest = properties.get(UNDOABLE_RUN) == target.stamp(run)
        if not (is_latest and target.table.companion("previous").exists()):
            raise LoadError(
                f"{target.name} does not have the table that run {run.name} replaced"
            )
        restore_previous(target.table, {STORED_RUN: target.stamp(rollback_run)})

    partition_columns = target.table.describe(any_format=True).partition_columns
    replace(target, layout=Layout(partition_columns)).record(
        build_manifest(target.read(), partition_columns), rollback_run
    )
