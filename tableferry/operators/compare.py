"""Exact snapshot diffs and source-to-target reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count_if,
    least,
    lit,
    struct,
    when,
)

from tableferry.functions.partitions import format_partition_values
from tableferry.functions.sql import column


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find the keys whose rows differ between two snapshots with the same columns.

    Returns:
        The key columns, `change_type` (`insert`, `delete` or `update`) and, for updates,
        `changed_columns` as a comma-separated list in the column order of `old_df`.
    """

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *map(column, key), struct(*map(column, old_df.columns)).alias(alias)
        )

    before, after = col("_old"), col("_new")
    column_diffs = (
        when(~before[name].eqNullSafe(after[name]), name) for name in old_df.columns
    )
    changed_cols = when(
        before.isNotNull() & after.isNotNull(), concat_ws(",", *column_diffs)
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        pack_rows(old_df, "_old")
        .join(pack_rows(new_df, "_new"), list(key), "full")
        .select(
            *map(column, key),
            change_type.alias("change_type"),
            changed_cols.alias("changed_columns"),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )


def reconcile(
    source_df: DataFrame, target_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Reconcile source and target rows per partition.

    Full rows are compared rather than hashes, and duplicate counts must match, so no key is
    required. Grouping by all columns distributes even the largest partition across all tasks.

    Returns:
        The partition values as strings, the row counts `n_source` and `n_target`, the unmatched row
        counts `n_only_source` and `n_only_target`, and `in_sync`.
    """
    data_cols = [
        column(name) for name in source_df.columns if name not in partition_cols
    ]

    def with_source_flag(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(
            *format_partition_values(partition_cols),
            *data_cols,
            lit(is_source).alias("_source"),
        )

    n_source = col("_n_source")
    n_target = col("_n_target")
    n_matched = least(n_source, n_target)
    return (
        with_source_flag(source_df, True)
        .unionByName(with_source_flag(target_df, False))
        .groupBy(*map(column, source_df.columns))
        .agg(
            count_if("_source").alias("_n_source"),
            count_if(~col("_source")).alias("_n_target"),
        )
        .groupBy(*map(column, partition_cols))
        .agg(
            F.sum(n_source).alias("n_source"),
            F.sum(n_target).alias("n_target"),
            F.sum(n_source - n_matched).alias("n_only_source"),
            F.sum(n_target - n_matched).alias("n_only_target"),
            bool_and(n_source == n_target).alias("in_sync"),
        )
    )
