"""Daily snapshot operations: point-in-time reads, retention, layout changes and SCD2 history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tableferry.catalog.table import Table
from tableferry.catalog.warehouse import Target
from tableferry.functions.sql import column
from tableferry.operators.arrange import repartition_for_write
from tableferry.operators.manifest import build_manifest
from tableferry.operators.partitions import drop_listed_partitions
from tableferry.operators.rebuild import rebuild, recover_rebuild
from tableferry.plans.spec import Layout, Run


def snapshot_as_of(table: Table, date_column: str, as_of_date: date) -> DataFrame:
    """Return the latest snapshot loaded on or before `as_of_date`, or no rows if there is none.

    The load date is resolved from the catalog's partition list, so only that date's files are read.
    """
    partitions = table.partitions(table.describe().partition_columns)
    candidates = partitions.filter(_as_date(date_column) <= as_of_date)
    [latest_date] = candidates.agg(F.max(column(date_column))).first()
    return table.read().filter(column(date_column) == lit(latest_date))


def expire_partitions(
    table: Table, date_column: str, today: date, keep_days: int
) -> None:
    """Drop partitions older than the retention period of `keep_days` days, including `today`.

    Partitions whose load date cannot be parsed as a date are retained.
    """
    if keep_days < 1:
        raise ValueError(f"keep_days must be at least 1, not {keep_days}")
    recover_rebuild(table)
    info = table.describe()
    partitions = table.partitions(info.partition_columns)
    expired = partitions.filter(_as_date(date_column) <= today - timedelta(keep_days))
    top_column, *nested_columns = info.partition_columns
    if (
        info.managed
        and nested_columns
        and top_column == date_column
        and not table.in_hive_metastore
    ):
        # Unlike the Hive metastore, this catalog would leave an empty directory for each date.
        for [load_date] in expired.select(column(date_column)).distinct().collect():
            table.clear({date_column: load_date})
    else:
        drop_listed_partitions(table, expired)


def change_layout(target: Target, layout: Layout, run: Run) -> Target:
    """Rewrite the target's data, including all load dates, into `layout`.

    The old layout stays readable until the rewrite completes.

    Returns:
        The updated target, to be used for subsequent operations.
    """
    target = replace(target, layout=layout)
    partition_columns = layout.partition_columns
    recover_rebuild(target.table)
    if not target.is_recorded(run):
        df = target.table.read_for_rewrite()
        Layout(partition_columns).check(df.columns)
        rebuild(
            target.table,
            repartition_for_write(df, partition_columns, target.policy.max_files),
            partition_columns,
        )
        target.record(build_manifest(target.read(), partition_columns), run)
    return target


def build_scd2_history(
    extracts: DataFrame,
    key: Sequence[str],
    date_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history from daily extracts, with one row per version of each key.

    A version ends when a tracked value changes or the key is missing from an extract; dates with
    no extract do not end a version. Keys are unique within an extract, so each window partition
    holds at most one row per day, and both windows share one shuffle.

    Returns:
        The key, `valid_from`, `valid_to` (the date of the first extract without the version, or
        null if it is current) and the tracked columns.
    """
    key_window = Window.partitionBy(*map(column, key)).orderBy("_day")
    tracked_values = struct(*map(column, tracked_columns)).alias("_values")
    is_same_version = (lag("_next_day").over(key_window) == col("_day")) & (
        lag("_values").over(key_window) == col("_values")
    )
    df = extracts.select(
        *map(column, key), column(date_column).alias("_day"), tracked_values
    )
    next_date = col("_next_day")
    valid_to = when(col("_closes"), next_date).otherwise(
        lead(next_date).over(key_window)
    )
    return (
        df.join(broadcast(_pair_successive_days(df)), "_day")
        .withColumn("_opens", ~is_same_version.eqNullSafe(True))
        .withColumn("_closes", lead("_opens", default=True).over(key_window))
        .filter("_opens OR _closes")
        .withColumn("valid_to", valid_to)
        .filter("_opens")
        .select(
            *map(column, key), col("_day").alias("valid_from"), "valid_to", "_values.*"
        )
    )


def compare_extract_volumes(
    extracts: DataFrame, key: Sequence[str], date_column: str, min_ratio: float = 0.5
) -> DataFrame:
    """Compare the row count and keys of each extract with those of the previous extract.

    Returns:
        One row per extract: its date, `n_rows`, `previous_date`, the key counts `n_added` and
        `n_removed`, and a `suspect` flag if `n_rows` is below `min_ratio` of the previous count.
    """
    key_window = Window.partitionBy(*map(column, key)).orderBy("_day")
    df = extracts.select(*map(column, key), column(date_column).alias("_day"))
    in_next_extract = lead("_day").over(key_window) == col("_next_day")
    daily_counts = (
        df.join(broadcast(_pair_successive_days(df)), "_day")
        .withColumn("_stays", in_next_extract)
        .groupBy("_day", "_next_day")
        .agg(count("*").alias("n_rows"), count_if("_stays").alias("n_staying"))
    )
    n_rows, n_previous, n_retained = map(
        col, ("now.n_rows", "was.n_rows", "was.n_staying")
    )
    return (
        daily_counts.alias("now")
        .join(
            daily_counts.alias("was"), col("now._day") == col("was._next_day"), "left"
        )
        .select(
            col("now._day").alias(date_column),
            n_rows,
            col("was._day").alias("previous_date"),
            (n_rows - n_retained).alias("n_added"),
            (n_previous - n_retained).alias("n_removed"),
            (n_rows < n_previous * min_ratio).eqNullSafe(True).alias("suspect"),
        )
    )


def _pair_successive_days(df: DataFrame) -> DataFrame:
    """Map each `_day` to the next extract date, `_next_day`. Returns at most one row per date."""
    dates_df = df.agg(sort_array(collect_set("_day")).alias("days"))
    return dates_df.select("days", posexplode("days").alias("position", "_day")).select(
        "_day", get("days", col("position") + 1).alias("_next_day")
    )


def _as_date(date_column: str) -> Column:
    return column(date_column).try_cast("date")
