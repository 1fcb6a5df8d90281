"""Backfill archived daily extracts into a target that retains history.

An archive holds many extracts in one table. Its `day_column` is a non-null date that identifies
each extract and is not stored in the target.
"""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tableferry.catalog.warehouse import Target
from tableferry.errors import LoadError
from tableferry.functions.sql import column
from tableferry.operators.load import prepare_target, store, read_stored_manifest


def backfill(
    target: Target,
    archive_df: DataFrame,
    day_column: str,
    run_name: str,
    days_per_write: int = 31,
) -> list[date]:
    """Load the extracts missing from the ledger, using each extract's date as its run date.

    Each batch of up to `days_per_write` days shares one scan and one write, and is then recorded in
    the ledger. A restart therefore reprocesses at most one batch and overwrites its partial output.

    Returns:
        The days that were loaded.
    """
    table_info = prepare_target(
        target, _with_load_date(target, archive_df, day_column).schema
    )
    missing_days_df = _distinct_days(archive_df, day_column).join(
        _recorded_days(target), "run_date", "left_anti"
    )
    days = sorted(row.run_date for row in missing_days_df.collect())
    for batch_days in batched(days, days_per_write):
        batch_df = archive_df.filter(column(day_column).isin(*batch_days))
        store(
            target,
            table_info,
            _with_load_date(target, batch_df, day_column),
            batch_days,
        )
        target.record_by_load_date(read_stored_manifest(target, batch_days), run_name)
    return days


def _recorded_days(target: Target) -> DataFrame:
    """Return the `run_date` of each ledger entry whose partition has that same load date.

    Other operations, such as layout changes, also have a run date but record other days' partitions.
    """
    run_date_prefix = concat(
        lit(f"{target.layout.date_column}='"), "run_date", lit("'")
    )
    return (
        target.entries()
        .filter(col("hivepartition").startswith(run_date_prefix))
        .select("run_date")
    )


def _distinct_days(archive_df: DataFrame, day_column: str) -> DataFrame:
    """Return the distinct extract dates: one row per day, regardless of extract size."""
    return archive_df.select(column(day_column).alias("run_date")).distinct()


def _with_load_date(
    target: Target, archive_df: DataFrame, day_column: str
) -> DataFrame:
    """Convert the archive's `day_column` into the target's load date column."""
    if not target.policy.keep_history:
        raise LoadError(
            f"{target.name} keeps no history, so each day would replace the last"
        )
    renamed_df = archive_df.withColumnRenamed(day_column, "_day")
    return renamed_df.withColumn(
        target.layout.date_column, renamed_df["_day"].cast("string")
    ).drop("_day")
