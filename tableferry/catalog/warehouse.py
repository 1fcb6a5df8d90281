"""Warehouse access and the target tables that loads write to."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableferry.catalog.ledger import ENTRY_COLUMNS, Ledger
from tableferry.catalog.table import Table
from tableferry.errors import LayoutError
from tableferry.functions.partitions import format_partition_spec
from tableferry.functions.sql import column
from tableferry.plans.spec import Layout, Policy, Run
from tableferry.scratch import new_scratch_path

LEDGER_TABLE = "tableferry.load_ledger"


@dataclass(frozen=True)
class Target:
    """A target table with its source, partition layout, write policy and ledger.

    Attributes:
        source: Source name as recorded in the ledger (`database.table`).
        name: Target name as recorded in the ledger (`database.table`).
    """

    source: str
    name: str
    layout: Layout
    policy: Policy
    table: Table
    ledger: Ledger

    def __post_init__(self) -> None:
        if self.policy.keep_history and self.layout.date_column is None:
            raise LayoutError(
                f"{self.name} needs a load-date column to keep its history"
            )

    @property
    def route(self) -> str:
        """The ledger key for this source-target pair."""
        return f"{self.source}--{self.name}"

    def read(self) -> DataFrame:
        """Read the target table by its catalog name."""
        return self.table.read()

    def stamp(self, run: Run) -> str:
        """Return a unique identifier for this run and source, for use in table properties.

        The value is hashed because Spark redacts properties containing words such as "token".
        """
        return sha256(f"{run.day} {run.name} {self.source}".encode()).hexdigest()

    def is_recorded(self, run: Run) -> bool:
        """Return whether the run is recorded in the ledger."""
        return self.ledger.has(self.route, run)

    def entries(self, run: Run | None = None) -> DataFrame:
        """Return this source-target pair's ledger entries, optionally filtered to one run."""
        return self.ledger.read(run).filter(col("route") == self.route)

    def record(
        self, manifest: DataFrame, run: Run, source: Column | None = None
    ) -> None:
        """Append one ledger entry for each row of `manifest`.

        Args:
            source: Expression for each row's source name. Defaults to this target's source.
        """
        entries = self._entries(manifest, lit(run.day), run.name, source)
        self.ledger.record(self.route, entries, run)

    def record_by_load_date(self, manifest: DataFrame, run_name: str) -> None:
        """Append ledger entries, using each partition's load date as its run date."""
        entries = self._entries(manifest, column(self.layout.date_column), run_name)
        self.ledger.record(self.route, entries)

    def _entries(
        self,
        manifest: DataFrame,
        run_date: Column,
        run_name: str,
        source: Column | None = None,
    ) -> DataFrame:
        return manifest.select(
            lit(self.source) if source is None else source,
            lit(self.name),
            format_partition_spec(self.layout.partition_columns),
            "n_rows",
            run_date.cast("date"),
            lit(run_name),
        ).toDF(*ENTRY_COLUMNS, "n_rows", "run_date", "run_name")


class Warehouse:
    """The databases in the session catalog, with a shared load ledger.

    Args:
        ledger: Ledger table name, as `database.table`.
        ledger_mirror: See `Ledger`.
        prefix: Prepended to every database name to isolate environments within one catalog. The
            ledger records names without the prefix.
        location: Base directory for new databases. Defaults to the catalog's default location.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        ledger: str = LEDGER_TABLE,
        ledger_mirror: Callable[[DataFrame], None] | None = None,
        prefix: str = "",
        location: str | None = None,
    ):
        self.spark = spark
        self._prefix = prefix
        self._location = location
        self.ledger = Ledger(self.table(ledger), ledger_mirror)

    @classmethod
    def sandbox(
        cls,
        spark: SparkSession,
        ledger_mirror: Callable[[DataFrame], None] | None = None,
    ) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, isolated from existing tables."""
        prefix = f"box_{uuid4().hex[:12]}_"
        location = new_scratch_path(spark, "warehouse")
        return cls(spark, ledger_mirror=ledger_mirror, prefix=prefix, location=location)

    def table(self, name: str) -> Table:
        """Return the `Table` for a qualified `database.table` name."""
        database, _, table = name.partition(".")
        if not database or not table:
            raise ValueError(f"expected database.table, not {name!r}")
        location = self._location and f"{self._location}/{database.lower()}.db"
        return Table(self.spark, self._prefix + database, table, location)

    def target(
        self,
        source: str,
        name: str,
        layout: Layout = Layout(),
        policy: Policy = Policy(),
    ) -> Target:
        """Return a `Target` for loading `source` into the table `name`."""
        return Target(source, name, layout, policy, self.table(name), self.ledger)
