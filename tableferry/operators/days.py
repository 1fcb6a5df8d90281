"""Read and overwrite individual load dates of a target that retains history."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace

from tableferry.catalog.warehouse import Target
from tableferry.functions.partitions import format_partition_values
from tableferry.functions.sql import column
from tableferry.operators.partitions import drop_listed_partitions
from tableferry.scratch import ScratchDir

_SPARK_FILE_NAME = r"^part-[0-9]+-([0-9a-f-]{36}).*"


def read_days(target: Target, load_dates: Sequence[date]) -> DataFrame:
    """Read the rows for `load_dates`. Partition pruning avoids listing other dates' directories."""
    return target.read().filter(_load_date_filter(target, load_dates))


def replace_days(target: Target, df: DataFrame, load_dates: Sequence[date]) -> None:
    """Replace all data for `load_dates` with `df`, which must already be prepared for writing.

    Nothing is deleted until the new rows are written, so a failed reload loses no data. Partitions
    that still contain old files afterwards no longer exist in the source and are dropped. Old files
    are identified by name from the listing, so only files in stale partitions are opened.
    """
    old_write_ids = {
        _parse_write_id(path) for path in read_days(target, load_dates).inputFiles()
    }
    _write(target, df, load_dates)
    if not old_write_ids:
        return
    target_df = read_days(target, load_dates)
    file_name = target_df.metadataColumn("_metadata").file_name
    stale_df = target_df.filter(
        regexp_replace(file_name, _SPARK_FILE_NAME, "$1").isin(*old_write_ids)
    )
    with ScratchDir(df.sparkSession) as scratch:
        stale_partitions_df = stale_df.select(
            *format_partition_values(target.layout.partition_columns)
        ).distinct()
        drop_listed_partitions(target.table, scratch.store(stale_partitions_df))


def _write(target: Target, df: DataFrame, load_dates: Sequence[date]) -> None:
    static_spec = _static_partition_spec(target, load_dates)
    if static_spec and target.layout.columns:
        partition_spec = static_spec | dict.fromkeys(target.layout.columns)
        target.table.overwrite_partitions(
            df.drop(column(target.layout.date_column)), partition_spec
        )
    else:
        target.table.overwrite_partitions(df)


def _parse_write_id(path: str) -> str:
    """Extract the id shared by all files of one write, falling back to the full file name."""
    return re.sub(_SPARK_FILE_NAME, r"\1", path.rpartition("/")[2])


def _static_partition_spec(
    target: Target, load_dates: Sequence[date]
) -> dict[str, str] | None:
    """Return a static spec if there is a single date, so the catalog need not list all partitions."""
    return (
        {target.layout.date_column: load_dates[0].isoformat()}
        if len(load_dates) == 1
        else None
    )


def _load_date_filter(target: Target, load_dates: Sequence[date]) -> Column:
    return column(target.layout.date_column).isin(
        [load_date.isoformat() for load_date in load_dates]
    )
