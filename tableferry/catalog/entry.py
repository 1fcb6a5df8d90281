"""Catalog metadata operations that Spark does not expose through SQL.

None of them reads, moves or deletes data. They only change a table's location, schema and
partitions, and whether it is managed or external.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tableferry.functions.sql import quote_name

# Set on a temporarily external table. Holds the location it will own once it is managed again.
_BORROWED_LOCATION_PROPERTY = "tableferry.lent_folder"

# Fields that a Hive metastore leaves unchanged on `alterTable`.
_HIVE_IMMUTABLE_FIELDS = ("schema", "partitionColumnNames", "bucketSpec", "provider")


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry of an existing table."""

    spark: SparkSession
    database: str
    name: str

    @property
    def location(self) -> str:
        """The table's storage location."""
        return self._path(self._read().location()).toString()

    def relocate(self, location: str) -> None:
        """Point an empty table at a new location, making it temporarily external if managed."""
        metadata = self._read()
        location_uri = self.spark._jvm.scala.Some(self._path(location).toUri())
        storage = _copy_case_class(metadata.storage(), locationUri=location_uri)
        self._write(self._released(_copy_case_class(metadata, storage=storage)))

    def release_folder(self) -> None:
        """Make a managed table external, so renaming or dropping it does not affect its files."""
        self._write(self._released(self._read()))

    def reclaim_folder(self) -> None:
        """Undo `release_folder`. A table that was originally external stays external."""
        metadata = self._read()
        saved_location = metadata.properties().get(_BORROWED_LOCATION_PROPERTY)
        if saved_location.isDefined() and saved_location.contains(
            metadata.location().toString()
        ):
            self._write(self._reclaimed(metadata))

    def mirror(self, source: CatalogEntry) -> None:
        """Turn an empty table into an external alias for the data at the location of `source`."""
        self._write(self._under_this_name(self._released(source._read())))

    def can_become(self, source: CatalogEntry) -> bool:
        """Return whether the catalog supports every metadata change that `become` requires."""
        if self.spark.conf.get("spark.sql.catalogImplementation") != "hive":
            return True
        current, desired = self._read(), source._read()
        return all(
            getattr(current, field)().equals(getattr(desired, field)())
            for field in _HIVE_IMMUTABLE_FIELDS
        )

    def become(self, source: CatalogEntry) -> None:
        """Atomically replace the location, format, schema and properties with those of `source`.

        Until `copy_partitions` is called, Spark discovers partitions by listing that location.
        """
        metadata = source._read()
        if metadata.properties().contains(_BORROWED_LOCATION_PROPERTY):
            metadata = self._reclaimed(metadata)
        self._write(self._under_this_name(metadata))

    def copy_partitions(self, source: CatalogEntry) -> None:
        """Replace the registered partitions with those of `source` and clear table statistics."""
        scala_none = self.spark._jvm.scala.Option.empty()
        old, new = (
            table._look_up("listPartitions", scala_none) for table in (self, source)
        )
        if old.nonEmpty():
            iterator = old.iterator()
            specs = [iterator.next().spec() for _ in range(old.size())]
            specs = self.spark._jvm.PythonUtils.toSeq(specs)
            if_exists, purge, retain_data = True, False, True
            self.change(
                "dropPartitions", *self._names, specs, if_exists, purge, retain_data
            )
        if new.nonEmpty():
            self.change("createPartitions", *self._names, new, False)
        if self._read().stats().isDefined():
            self.change("alterTableStats", *self._names, scala_none)
        if source._read().tracksPartitionsInCatalog():
            self._write(_copy_case_class(self._read(), tracksPartitionsInCatalog=True))

    def change(self, method: str, *args: object) -> None:
        """Apply one metastore change by calling `method` on Spark's `ExternalCatalog`."""
        getattr(self._catalog, method)(*args)

    @property
    def _catalog(self) -> JavaObject:
        return self.spark._jsparkSession.sharedState().externalCatalog()

    @property
    def _names(self) -> tuple[str, str]:
        if self.spark.conf.get("spark.sql.caseSensitive") == "true":
            return self.database, self.name
        return self.database.lower(), self.name.lower()

    def _look_up(self, method: str, *args: object) -> JavaObject:
        return getattr(self._catalog, method)(*self._names, *args)

    def _read(self) -> JavaObject:
        return self._look_up("getTable")

    def _write(self, metadata: JavaObject) -> None:
        self.change("alterTable", metadata)
        self.spark.catalog.refreshTable(
            f"{quote_name(self.database)}.{quote_name(self.name)}"
        )

    def _under_this_name(self, metadata: JavaObject) -> JavaObject:
        current = self._read()
        preserved = {
            field: getattr(current, field)()
            for field in ("identifier", "owner", "createTime")
        }
        return _copy_case_class(metadata, tracksPartitionsInCatalog=False, **preserved)

    def _released(self, metadata: JavaObject) -> JavaObject:
        if metadata.tableType().name() != "MANAGED":
            return metadata
        properties = metadata.properties().updated(
            _BORROWED_LOCATION_PROPERTY, metadata.location().toString()
        )
        return _copy_case_class(
            metadata, tableType=self._table_types.EXTERNAL(), properties=properties
        )

    def _reclaimed(self, metadata: JavaObject) -> JavaObject:
        properties = metadata.properties().removed(_BORROWED_LOCATION_PROPERTY)
        return _copy_case_class(
            metadata, tableType=self._table_types.MANAGED(), properties=properties
        )

    @property
    def _table_types(self) -> JavaObject:
        return getattr(
            self.spark._jvm, "org.apache.spark.sql.catalyst.catalog.CatalogTableType"
        )

    def _path(self, location: object) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _copy_case_class(case_class: JavaObject, **overrides: object) -> JavaObject:
    """Copy a Scala case class with `overrides`. Py4J requires passing every field positionally."""
    names = case_class.productElementNames().mkString(" ").split()
    fields = {
        name: case_class.productElement(index) for index, name in enumerate(names)
    }
    return case_class.copy(*(fields | overrides).values())
