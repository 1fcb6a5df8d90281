"""Append-only ledger of the partitions written by each load."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tableferry.catalog.table import Partition, Table
from tableferry.functions.partitions import DEFAULT_PARTITION, format_partition_path
from tableferry.plans.spec import Run
from tableferry.storage import StoragePath

# Source, target and partition spec: the columns common to every ledger backend.
ENTRY_COLUMNS = ("mysqltable", "hivetable", "hivepartition")

_PARTITION_COLUMNS = ("route", "run_date", "run_name")

_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in ENTRY_COLUMNS),
        StructField("n_rows", LongType()),
        StructField("recorded_at", TimestampType()),
        StructField("route", StringType()),
        StructField("run_date", DateType()),
        StructField("run_name", StringType()),
    ]
)

_IMPORT_ROUTE = "imported"


class Ledger:
    """A catalog table with one row per partition written by each load.

    Each run of a route (a source-target pair) has its own ledger partition. As a result, its rows
    are committed atomically, concurrent loads never write to the same directory, and checking
    whether a run was recorded takes only a catalog lookup.

    Args:
        table: The table backing the ledger, created on first use.
        mirror: Callback that receives the `ENTRY_COLUMNS`, `run_date` and `run_name` of new rows
            before they are written. A restart may redeliver a run; `RelationalLedger` ignores
            such duplicates.
    """

    def __init__(self, table: Table, mirror: Callable[[DataFrame], None] | None = None):
        self.table = table
        self._mirror = mirror
        self._creation = threading.Lock()

    def read(self, run: Run | None = None) -> DataFrame:
        """Return the entries for `run`, or all entries if no run is given."""
        self._create_if_absent()
        df = self.table.read()
        if run is None:
            return df
        return df.filter(
            col("run_date").eqNullSafe(run.day) & (col("run_name") == run.name)
        )

    def has(self, route: str, run: Run) -> bool:
        """Return whether the run is recorded, even if it has no entries."""
        return self.table.exists() and self.table.has_partition(
            _run_partition(route, run)
        )

    def record(self, route: str, entries: DataFrame, run: Run | None = None) -> None:
        """Append `entries`, which has the `ENTRY_COLUMNS`, `n_rows`, `run_date` and `run_name`.

        Args:
            run: The run that all entries belong to, if there is only one. Passing it makes the
                write cost independent of the number of runs in the ledger.
        """
        if self._mirror:
            self._mirror(entries.drop("n_rows"))
        entries = entries.withColumn("recorded_at", current_timestamp())
        if run:
            self._write_run(route, run, entries)
        else:
            self._write_runs(route, entries)

    def import_entries(self, entries: DataFrame, name: str) -> None:
        """Import entries from an external ledger. Idempotent for a given `name`."""
        if not self.has(_IMPORT_ROUTE, run := Run(None, name)):
            self._write_run(_IMPORT_ROUTE, run, entries.select(*ENTRY_COLUMNS))

    def fold(self, route: str, run_names: Sequence[str], merged_run: Run) -> None:
        """Compact the named runs of one day into `merged_run`. Those runs must never restart.

        Entries are visible under both the original and merged runs until this completes. If it is
        interrupted, call it again.
        """
        if not self.has(route, merged_run):
            day_filter = (col("route") == route) & col("run_date").eqNullSafe(
                merged_run.day
            )
            entries = self.read().filter(day_filter & col("run_name").isin(*run_names))
            self._write_run(route, merged_run, entries.hint("rebalance"))
        self.table.drop_partitions(
            _run_partition(route, Run(merged_run.day, name)) for name in run_names
        )

    def _write_run(self, route: str, run: Run, entries: DataFrame) -> None:
        """Write the run's partition directory, then register it to make it visible to readers."""
        self._create_if_absent()
        partition = _run_partition(route, run)
        location = self.table.entry.location
        path = f"{location}/{format_partition_path(partition)}"
        df = entries.drop(*_PARTITION_COLUMNS)
        if StoragePath(self.table.spark, path).exists():
            # A previous attempt left files here, which must be overwritten through the catalog.
            run_columns = {
                "run_date": lit(run.day).cast("date"),
                "run_name": lit(run.name),
            }
            self._write_runs(route, df.withColumns(run_columns))
            return
        df.write.parquet(path)
        self.table.add_partitions([partition], location)
        self.table.refresh()

    def _write_runs(self, route: str, entries: DataFrame) -> None:
        """Write entries for any number of runs. Spark has to list all of the route's partitions."""
        self._create_if_absent()
        partition_spec = dict.fromkeys(_PARTITION_COLUMNS) | {"route": route}
        self.table.overwrite_partitions(entries, partition_spec)

    def _create_if_absent(self) -> None:
        with self._creation:
            if not self.table.exists():
                self.table.create(_SCHEMA, _PARTITION_COLUMNS)


def _run_partition(route: str, run: Run) -> Partition:
    run_date = DEFAULT_PARTITION if run.day is None else run.day.isoformat()
    return dict(zip(_PARTITION_COLUMNS, (route, run_date, run.name), strict=True))
