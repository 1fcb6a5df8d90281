"""Snapshot loads: write a full copy of a source to its target and record it in the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tableferry.catalog.properties import (
    APPEND_MARK,
    CONVERSION,
    KEEPS_HISTORY,
    STORED_RUN,
    UNDOABLE_RUN,
    UNFINISHED,
    UPSERT_MARK,
)
from tableferry.catalog.table import Table, TableInfo
from tableferry.catalog.warehouse import Target
from tableferry.errors import LoadError
from tableferry.functions.sql import column
from tableferry.operators.arrange import repartition_for_write, conform_to_schema
from tableferry.operators.days import read_days, replace_days
from tableferry.operators.manifest import build_manifest
from tableferry.operators.positions import AppliedPositions
from tableferry.operators.rebuild import SnapshotCheck, rebuild, recover_rebuild
from tableferry.plans.schema import Action, LoadPlan, plan_load
from tableferry.plans.spec import Layout, Run


def load(
    target: Target, snapshot: DataFrame, run: Run, check: SnapshotCheck | None = None
) -> Action:
    """Create, reload or evolve `target` from `snapshot`, then record the partitions written.

    The source is copied once: the ledger's partitions and row counts come from the written files.
    Retrying with the same `run` resumes it, and copies the source again only if the write was
    incomplete. A table created by another tool under the target's name is adopted, regardless of
    its format. If that table is external, its files are left untouched.

    Args:
        check: Optional validation callback; see `rebuild`. Requires a policy that swaps tables.

    Raises:
        LoadError: The snapshot is incompatible with the target. Nothing has been written.
    """
    action = write_snapshot_once(target, snapshot, run, check)
    if action is not Action.ALREADY_DONE:
        target.record(read_stored_manifest(target, [run.day]), run)
    return action


def write_snapshot_once(
    target: Target, snapshot: DataFrame, run: Run, check: SnapshotCheck | None = None
) -> Action:
    """Write the snapshot unless this run has already written it. This is the first step of `load`."""
    target.layout.check(snapshot.columns)
    if target.is_recorded(run):
        return Action.ALREADY_DONE

    info = recover_and_describe(target.table)
    run_stamp = target.stamp(run)
    if info and info.properties.get(STORED_RUN) == run_stamp:
        action = Action.RECORD_ONLY
    else:
        df = with_layout_columns(snapshot, target.layout, run)
        action = store(target, info, df, [run.day], run_stamp, check)
    AppliedPositions(target).forget()
    return action


def with_layout_columns(df: DataFrame, layout: Layout, run: Run) -> DataFrame:
    """Add the layout's derived partition columns: the run date as a string, or a key bucket."""
    if layout.date_column:
        df = df.withColumn(layout.date_column, lit(run.day.isoformat()))
    return with_key_bucket(df, layout)


def with_key_bucket(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's bucket column, if any. Keys are hashed as strings to allow type widening."""
    if not layout.buckets:
        return df
    key_hash = xxhash64(*(column(name).cast("string") for name in layout.buckets.key))
    bucket = pmod(key_hash, lit(layout.buckets.count)).cast("int")
    return df.withColumn(layout.buckets.column, bucket)


def recover_and_describe(table: Table) -> TableInfo | None:
    """Recover any interrupted rebuild and return the table's metadata, or `None` if it is missing."""
    recover_rebuild(table)
    if not table.exists():
        return None
    table.refresh()
    return table.describe(any_format=True)


def store(
    target: Target,
    info: TableInfo | None,
    df: DataFrame,
    load_dates: Sequence[date],
    run_stamp: str = "",
    check: SnapshotCheck | None = None,
) -> Action:
    """Write `df` to the target, choosing the write strategy from the target's state and policy.

    Args:
        load_dates: The load dates already assigned to the rows of `df`.
        run_stamp: The value `STORED_RUN` is set to once the write completes.
    """
    table = target.table
    layout = target.layout
    policy = target.policy
    if info and KEEPS_HISTORY in info.properties and not policy.keep_history:
        raise LoadError(
            f"{target.name} holds a history; unset {KEEPS_HISTORY} to replace it"
        )
    if check and not policy.switches_tables:
        raise LoadError(
            f"loads write into {target.name} directly, so they cannot be checked first"
        )
    # A full snapshot invalidates the append and upsert watermarks.
    properties = {APPEND_MARK: "", UPSERT_MARK: ""}
    if policy.keep_history:
        properties[KEEPS_HISTORY] = "true"

    plan = plan_load(df.schema, info, layout, policy.keep_history)
    repartition_columns = (
        layout.columns if len(load_dates) == 1 else layout.partition_columns
    )
    df = repartition_for_write(
        conform_to_schema(df, plan.schema), repartition_columns, policy.max_files
    )
    if info and policy.keep_history:
        table.set_properties({STORED_RUN: UNFINISHED, **properties})
        _alter(target, info, plan)
        replace_days(target, df, load_dates)
        table.set_properties({STORED_RUN: run_stamp})
    elif policy.in_place and _is_compatible_with_plan(info, plan):
        table.set_properties({STORED_RUN: UNFINISHED, UNDOABLE_RUN: "", **properties})
        table.overwrite(df)
        table.set_properties({STORED_RUN: run_stamp})
    else:
        properties |= {
            STORED_RUN: run_stamp,
            UNDOABLE_RUN: run_stamp if info and policy.keep_previous else "",
        }
        rebuild(
            table, df, layout.partition_columns, properties, check=check, adopt=True
        )
    return plan.action


def read_stored_rows(target: Target, load_dates: Sequence[date]) -> DataFrame:
    """Read back, by table name, the rows written by the loads for `load_dates`."""
    return (
        read_days(target, load_dates) if target.policy.keep_history else target.read()
    )


def read_stored_manifest(target: Target, load_dates: Sequence[date]) -> DataFrame:
    """Build the partition manifest of the rows returned by `read_stored_rows`."""
    return build_manifest(
        read_stored_rows(target, load_dates), target.layout.partition_columns
    )


def prepare_target(target: Target, schema: StructType) -> TableInfo:
    """Create or evolve the target to accept rows with `schema`, preserving existing data."""
    Layout(target.layout.partition_columns).check(schema.names)
    info = recover_and_describe(target.table)
    plan = plan_load(schema, info, target.layout, keep_history=True)
    return _alter(target, info, plan)


def _is_compatible_with_plan(info: TableInfo | None, plan: LoadPlan) -> bool:
    return (
        plan.action is Action.RELOAD
        and info.spark_parquet
        and plan.schema == info.schema
    )


def _alter(target: Target, info: TableInfo | None, plan: LoadPlan) -> TableInfo:
    """Apply the planned schema to the table, preserving existing data."""
    table = target.table
    partition_columns = target.layout.partition_columns
    if plan.action is Action.CREATE:
        table.create(plan.schema, partition_columns)
    elif plan.action is Action.WIDEN or not info.spark_parquet:
        # The catalog cannot change a table's format or a Parquet column's type in place.
        df = conform_to_schema(table.read_for_rewrite(), plan.schema)
        df = repartition_for_write(df, partition_columns, target.policy.max_files)
        rebuild(
            table,
            df,
            partition_columns,
            {CONVERSION: f"conversion-{uuid4().hex}"},
            adopt=True,
        )
    elif plan.action is Action.ADD_COLUMNS:
        table.add_columns(StructType(plan.schema.fields[len(info.schema) :]))
    if not _is_compatible_with_plan(info, plan):
        info = table.describe()

    if run_name := info.properties.get(CONVERSION):
        if not target.is_recorded(conversion_run := Run(None, run_name)):
            target.record(
                build_manifest(table.read(), partition_columns), conversion_run
            )
        table.set_properties({CONVERSION: ""})
    return info
