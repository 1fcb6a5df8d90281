"""DDL and DML operations on a Parquet table in the session catalog.

Every change goes through the catalog. Spark deletes overwritten and dropped data as part of those
statements, so the catalog and storage stay in sync.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tableferry.catalog.entry import CatalogEntry
from tableferry.errors import LoadError
from tableferry.functions.partitions import (
    DEFAULT_PARTITION,
    format_partition_path,
    parse_partition_path,
)
from tableferry.functions.sql import quote_name, quote_text
from tableferry.storage import StoragePath

# A partition spec: column names mapped to string values, outermost level first.
Partition = Mapping[str, str]


@dataclass(frozen=True)
class TableInfo:
    """Table metadata from the catalog."""

    schema: StructType
    partition_columns: tuple[str, ...]
    location: str
    managed: bool
    spark_parquet: bool
    properties: Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table, which may not exist yet.

    Attributes:
        database_location: The location to use if the table's database has to be created.
            Defaults to the location chosen by the catalog.
    """

    spark: SparkSession
    database: str
    name: str
    database_location: str | None = None

    @property
    def identifier(self) -> str:
        """The quoted, qualified table name for use in SQL."""
        return f"{quote_name(self.database)}.{quote_name(self.name)}"

    @property
    def in_hive_metastore(self) -> bool:
        """Whether the session catalog is a Hive metastore rather than Spark's in-memory one."""
        return self.spark.conf.get("spark.sql.catalogImplementation") == "hive"

    @property
    def entry(self) -> CatalogEntry:
        """The table's catalog entry, for metadata changes that SQL does not support."""
        return CatalogEntry(self.spark, self.database, self.name)

    def companion(self, role: str) -> Table:
        """Return an auxiliary table in the same database, with a name reserved for this library."""
        return replace(self, name=f"{self.name}__tableferry_{role}")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog, ignoring temporary views."""
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Read the table. Partition columns come last."""
        return self.spark.table(self.identifier)

    def read_for_rewrite(self) -> DataFrame:
        """Refresh and read the table as input for an in-place rewrite.

        Raises:
            LoadError: A previous write was killed while committing partitions. Some rows may exist
                only in its staging directory, and the rewrite would lose them permanently.
        """
        table_path = StoragePath(self.spark, self.entry.location)
        if staged_partition := table_path.first_match(".spark-staging-*/*=*"):
            raise LoadError(
                f"{self.identifier} may lack rows that a killed write has left in "
                f"{staged_partition.rpartition('/')[0]}; restore them or remove that folder"
            )
        self.refresh()
        return self.read()

    def refresh(self) -> None:
        """Invalidate the cached schema and file listing, which another session may have changed."""
        self.spark.catalog.refreshTable(self.identifier)

    def describe(self, any_format: bool = False) -> TableInfo:
        """Return the table's metadata.

        Formats other than Spark Parquet have different write semantics and are rejected unless
        `any_format` is set.
        """
        [[description]] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier} AS JSON"
        ).collect()
        details = json.loads(description)
        is_spark_parquet = details.get("provider", "").lower() == "parquet"
        if details["type"] == "VIEW":
            raise LoadError(f"{self.identifier} is a view")
        if not (is_spark_parquet or any_format):
            raise LoadError(
                f"{self.identifier} is not a Spark Parquet table; a load takes it over"
            )
        comment = {"comment": details["comment"]} if "comment" in details else {}
        return TableInfo(
            schema=self.read().schema,
            partition_columns=tuple(details.get("partition_columns", ())),
            location=details["location"],
            managed=details["type"] == "MANAGED",
            spark_parquet=is_spark_parquet,
            properties={**details.get("table_properties", {}), **comment},
        )

    def create_database(self) -> None:
        """Create the table's database if it does not exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quote_name(self.database)}"
        if self.database_location:
            statement += f" LOCATION {quote_text(self.database_location)}"
        self.spark.sql(statement)

    def create(
        self,
        schema: StructType,
        partition_columns: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create an empty managed table, along with its database if needed."""
        self.create_database()
        statement = (
            f"CREATE TABLE {self.identifier} ({schema.toNullable().toDDL()}) "
            "USING parquet OPTIONS (compression 'snappy')"
        )
        if partition_columns:
            statement += (
                f" PARTITIONED BY ({', '.join(map(quote_name, partition_columns))})"
            )
        properties = dict(properties or {})
        if comment := properties.pop("comment", None):
            statement += f" COMMENT {quote_text(comment)}"
        if properties:
            statement += f" TBLPROPERTIES {_format_properties(properties)}"
        self.spark.sql(statement)

    def create_like(self, source: Table) -> None:
        """Create an empty managed table with the schema, partitioning and format of `source`."""
        self.spark.sql(f"CREATE TABLE {self.identifier} LIKE {source.identifier}")

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")

    def rename_to(self, target: Table) -> None:
        """Rename the table to `target`. An external table keeps its location."""
        self._alter(f"RENAME TO {target.identifier}")

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting any files. The new columns are null in existing rows."""
        self._alter(f"ADD COLUMNS ({columns.toNullable().toDDL()})")

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Set table properties in a single statement."""
        self._alter(f"SET TBLPROPERTIES {_format_properties(properties)}")

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table as new files."""
        self._insert(f"INTO {self.identifier}", df)

    def recover_append(self) -> None:
        """Make the rows written by a killed append visible, so that a restart can skip them.

        Its completed files are in the table's staging directory or in unregistered partitions. The
        next append would commit them along with its own, so an empty append does that up front.
        """
        info = self.describe()
        self.append(self.spark.createDataFrame([], info.schema).limit(0))
        if info.partition_columns:
            self.sync_partitions()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table, including all partitions."""
        self._insert(
            f"OVERWRITE {self.identifier} WITH (partitionOverwriteMode 'static')", df
        )

    def clear(self, under: Partition) -> None:
        """Delete all partitions matching the prefix `under`, including their directories."""
        info = self.describe()
        empty_df = self.spark.createDataFrame([], info.schema).limit(0).drop(*under)
        clause = f"OVERWRITE {self.identifier} WITH (partitionOverwriteMode 'static')"
        partition_spec = dict.fromkeys(info.partition_columns) | dict(under)
        self._insert(f"{clause} {_format_partition_clause(partition_spec)}", empty_df)

    def overwrite_partitions(
        self, df: DataFrame, partition_spec: Mapping[str, str | None] | None = None
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        New partitions are staged and moved into place on commit. `df` may therefore read from this
        same table, and writes to different partitions may run concurrently.

        Args:
            partition_spec: All partition columns, with static values for the leading ones omitted
                from `df` and `None` for the dynamic ones. Spark then only looks up partitions that
                match the static values.
        """
        clause = f"OVERWRITE {self.identifier} WITH (partitionOverwriteMode 'dynamic')"
        self._insert(f"{clause} {_format_partition_clause(partition_spec)}", df)

    def partitions(
        self, columns: Sequence[str], under: Partition | None = None
    ) -> DataFrame:
        """Return the registered partitions as string values in the table's partition `columns`."""
        return self._folder_names(under).select(
            *parse_partition_path(col("partition"), columns)
        )

    def has_partition(self, partition: Partition) -> bool:
        """Return whether this exact partition is registered in the catalog."""
        return (format_partition_path(partition),) in self._folder_names(
            partition
        ).collect()

    def add_partitions(self, partitions: Iterable[Partition], location: str) -> None:
        """Register partitions at their directories under `location`, skipping existing ones."""
        clauses = [
            f"{_format_partition_clause(partition)} "
            f"LOCATION {quote_text(f'{location}/{format_partition_path(partition)}')}"
            for partition in partitions
        ]
        self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions if they exist. For a managed table, also delete their directories."""
        self._alter(
            f"DROP IF EXISTS {', '.join(map(_format_partition_clause, partitions))}"
        )

    def sync_partitions(self) -> None:
        """Register partitions missing from the catalog and drop those without a directory."""
        self.spark.sql(f"REPAIR TABLE {self.identifier} SYNC PARTITIONS")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _folder_names(self, under: Partition | None) -> DataFrame:
        return self.spark.sql(
            f"SHOW PARTITIONS {self.identifier} {_format_partition_clause(under)}"
        )

    def _insert(self, clause: str, df: DataFrame) -> None:
        clause = clause.replace("{", "{{").replace("}", "}}")
        df.sparkSession.sql(f"INSERT {clause} BY NAME SELECT * FROM {{rows}}", rows=df)
        if df.sparkSession is not self.spark:
            # A streaming micro-batch runs in its own session.
            self.refresh()


def _format_partition_clause(partition: Mapping[str, str | None] | None) -> str:
    def format_column(name: str, value: str | None) -> str:
        if value is None:
            return quote_name(name)
        return f"{quote_name(name)} = {'NULL' if value == DEFAULT_PARTITION else quote_text(value)}"

    return (
        f"PARTITION ({', '.join(starmap(format_column, partition.items()))})"
        if partition
        else ""
    )


def _format_properties(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{quote_text(key)} = {quote_text(value)}" for key, value in properties.items()
    )
    return f"({', '.join(pairs)})"
