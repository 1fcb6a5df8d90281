"""Reader for the MySQL table specified by a control row."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import rtrim

from tableferry.errors import ControlError
from tableferry.operators.merge import ChangeLogSpec
from tableferry.plans.control import SOURCE_URL, ControlRow
from tableferry.sources.jdbc import N_RANGES, JdbcTable
from tableferry.sources.live import consistent_snapshot
from tableferry.sources.native_types import NativeColumn, decode

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MySqlReader:
    """Reads full source tables over `n_ranges` connections, partitioned by primary key.

    Control rows do not specify a key, so it is looked up in `information_schema`. A single integer
    key is split into ranges, which use the index, and any other key into hash buckets. A table
    without a primary key is read over a single connection, because a concurrent update could move
    a row between partitions.

    Attributes:
        native_types: Whether to use `tableferry.sources.native_types` instead of Spark's mapping.
        options: See `JdbcTable`.
        url: JDBC URL template, with `%s` placeholders for the host and the database.
    """

    spark: SparkSession
    n_ranges: int = N_RANGES
    native_types: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    url: str = SOURCE_URL

    def __post_init__(self) -> None:
        if self.n_ranges < 1:
            raise ValueError(f"n_ranges must be at least 1, not {self.n_ranges}")

    def __call__(self, row: ControlRow) -> DataFrame:
        """Read the full table. Each connection sees it at a different point in time."""
        table, columns, key = self._look_up(row)
        if not key:
            log.warning("%s has no primary key and is read by one task", row.source)
        elif self.n_ranges > 1:
            log.warning(
                "%s is read over %d connections without a change log, so if it is being written "
                "to, the copy shows no single moment",
                row.source,
                self.n_ranges,
            )
        relation, key = self._fetching(table, columns, key)
        return self._decoded(self._read(relation, key), columns)

    @contextmanager
    def at_one_moment(self, row: ControlRow, log_name: str) -> Iterator[DataFrame]:
        """Yield a consistent point-in-time snapshot; see `tableferry.sources.live`.

        Args:
            log_name: Name of the change log table in the same database, with `%s` for the source
                table name. It has the source columns plus those defined by `ChangeLogSpec`.
        """
        table, columns, key = self._look_up(row)
        if not key:
            # A table without a primary key is read in one statement, so it is already consistent.
            yield self(row)
            return
        changes = replace(
            table, table=table.quote(log_name.replace("%s", row.source_table))
        )
        changes, _ = self._fetching(
            changes, columns, key, ChangeLogSpec.position, ChangeLogSpec.kind
        )
        table, key = self._fetching(table, columns, key)
        spec = ChangeLogSpec(tuple(col.name for col in key))
        read = partial(self._read, key=key)
        with consistent_snapshot(
            self.spark, table, changes, spec, self.n_ranges, read
        ) as snapshot:
            log.info("%s is copied as of change %s", row.source, snapshot.position)
            yield self._decoded(snapshot.rows, columns)

    def _look_up(
        self, row: ControlRow
    ) -> tuple[JdbcTable, list[NativeColumn], list[NativeColumn]]:
        if not row.host or not row.user:
            raise ControlError(
                f"the control row of {row.source} lacks a host or a user"
            )
        url = self.url % (row.host, row.source_database)
        metadata = JdbcTable(
            url, "information_schema.columns", row.user, row.password, self.options
        )
        table = replace(metadata, table=metadata.quote(row.source_table))
        return table, *self._declared_columns(metadata, row)

    def _fetching(
        self,
        table: JdbcTable,
        columns: list[NativeColumn],
        key: list[NativeColumn],
        *extra_columns: str,
    ) -> tuple[JdbcTable, list[NativeColumn]]:
        """Return the JDBC relation for `columns` and `extra_columns`, and its partitioning key."""
        if not self.native_types:
            return table, key
        # Partition on the raw key rather than its string cast so the database can use the index.
        key_aliases = {
            col: replace(col, name=f"tableferry_key_{i}") for i, col in enumerate(key)
        }
        exprs = [col.fetch_sql(table.quote(col.name)) for col in columns]
        exprs += [
            f"{table.quote(col.name)} AS {table.quote(alias.name)}"
            for col, alias in key_aliases.items()
        ]
        return table.select(*exprs, *map(table.quote, extra_columns)), list(
            key_aliases.values()
        )

    def _decoded(self, df: DataFrame, columns: list[NativeColumn]) -> DataFrame:
        return decode(df, columns) if self.native_types else df

    def _read(self, table: JdbcTable, key: Sequence[NativeColumn]) -> DataFrame:
        if not key:
            return table.read(self.spark)
        if len(key) == 1 and key[0].is_integer:
            return table.snapshot(self.spark, key[0].name, self.n_ranges)
        return table.read_buckets(self.spark, [col.name for col in key], self.n_ranges)

    def _declared_columns(
        self, metadata: JdbcTable, row: ControlRow
    ) -> tuple[list[NativeColumn], list[NativeColumn]]:
        """Return the table's columns in ordinal order, and its primary key columns."""
        column_rows = (
            metadata.read(self.spark)
            .filter(F.col("table_schema") == row.source_database)
            .filter(F.col("table_name") == row.source_table)
            .select(
                "ordinal_position", "column_name", "column_type", rtrim("column_key")
            )
            .collect()
        )
        if not column_rows:
            raise ControlError(
                f"the source {row.source} does not exist or is not visible"
            )
        key_types = {
            NativeColumn(name, dtype): key_type
            for _, name, dtype, key_type in sorted(column_rows)
        }
        return list(key_types), [
            col for col, key_type in key_types.items() if key_type == "PRI"
        ]
