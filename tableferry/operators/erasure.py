"""Erase data subjects' records from all data stored for a target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tableferry.catalog.warehouse import Target
from tableferry.errors import LoadError
from tableferry.operators.manifest import build_manifest
from tableferry.operators.rebuild import drop_helper_table, recover_rebuild
from tableferry.operators.rewrite import is_finished, rewrite_partitions, rewrite_whole
from tableferry.plans.schema import require_layout
from tableferry.plans.spec import Run
from tableferry.scratch import ScratchDir
from tableferry.storage import StoragePath


def erase_subjects(target: Target, subjects_df: DataFrame, run: Run) -> None:
    """Delete rows that match `subjects_df` on all of its columns, across all load dates.

    Nulls never match. A single scan of the join keys finds the affected partitions. Only those are
    rewritten and recorded, and any left empty are dropped. The number of subjects is unlimited:
    they are materialized first so that Spark can decide whether to broadcast them. The backup table
    used to roll back a load is dropped if it may contain any of the subjects.

    Raises:
        LoadError: Erased rows could remain in storage, because the table is external and retains the
            files of dropped partitions, or because an interrupted write left a staging directory.
    """
    table = target.table
    partition_cols = target.layout.partition_columns
    recover_rebuild(table)
    if is_finished(target, run):
        return
    table_info = table.describe()
    require_layout(table_info, target.layout)
    if not table_info.managed:
        raise LoadError(
            f"{target.name} is external, so erased rows could stay in its folder"
        )
    if staging_dir := StoragePath(table.spark, table_info.location).first_match(
        "{_temporary,.*-staging*}"
    ):
        raise LoadError(
            f"{staging_dir} may hold rows to erase; restore or remove that folder first"
        )

    with ScratchDir(table.spark) as scratch:
        subjects_df, join_keys = (
            scratch.store(subjects_df.distinct()),
            subjects_df.columns,
        )
        backup_table = table.companion("previous")
        if backup_table.exists() and _may_contain_subjects(
            backup_table.read(), subjects_df
        ):
            drop_helper_table(backup_table)

        target_df = table.read_for_rewrite()
        flagged_df = target_df.join(
            subjects_df.withColumn("_erased", lit(True)), join_keys, "left"
        )
        affected_partitions_df = (
            build_manifest(
                flagged_df, partition_cols, count("_erased").alias("_n_erased")
            )
            .filter("_n_erased > 0")
            .withColumn("n_rows", col("n_rows") - col("_n_erased"))
        )
        remaining_df = target_df.join(subjects_df, join_keys, "left_anti").to(
            target_df.schema
        )
        if partition_cols:
            rewrite_partitions(target, remaining_df, affected_partitions_df, run)
        else:
            rewrite_whole(
                target, None if affected_partitions_df.isEmpty() else remaining_df, run
            )


def _may_contain_subjects(df: DataFrame, subjects_df: DataFrame) -> bool:
    """Check for matching rows, assuming a match if `df` predates an added or renamed key column."""
    if not set(subjects_df.columns) <= set(df.columns):
        return True
    return not df.join(subjects_df, subjects_df.columns, "left_semi").isEmpty()
