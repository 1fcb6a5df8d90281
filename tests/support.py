"""Helpers for building small DataFrames, inspecting the warehouse and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry import Run, Target
from tableferry.catalog.table import Table

with_both_catalogs = pytest.mark.parametrize("catalog", ["in-memory", "hive"])
with_hive_catalog = pytest.mark.parametrize("catalog", ["hive"])

# Synthetic partition values that could break directory names, SQL literals or type inference.
EDGE_CASE_VALUES = (
    *(
        "plain",
        "Plain",
        " lead",
        "a:b",
        "a/b=c d",
        "o'br",
        'say "hi"',
        "100%",
        "%3A",
        "a+b",
    ),
    *(
        "back\\slash",
        "${env:HOME}",
        "{rows}",
        "tab\there",
        "007",
        "7",
        "null",
        "云杉",
        "_hidden",
    ),
)

# Keywords of SQL statements that modify a table or the catalog.
_MUTATING_SQL_KEYWORDS = ("INSERT", "ALTER", "CREATE TABLE", "DROP", "REPAIR")


def make_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from `rows` with the schema declared in `ddl`."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the schema of `df` that fails during task execution."""
    return df.repartition(2).where(assert_true(spark_partition_id() < 0).isNull())


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(
        tuple(row[name] for name in columns or df.columns) for row in df.collect()
    )


def make_row_counts(*rows: tuple) -> Counter:
    """Build the expected `collect_row_counts` result for the given rows."""
    return Counter(rows)


def make_march_run(day: int, name: str | None = None) -> Run:
    """Create a run for the given day in March 2024, with a new ID unless `name` is given."""
    return Run(date(2024, 3, day), name) if name else Run(date(2024, 3, day))


def get_table_path(table: Table) -> Path:
    return Path(unquote(urlparse(table.describe().location).path))


def list_data_files(table: Table) -> set[str]:
    """List data files relative to the table directory. File names are unique across writes."""
    table_dir = get_table_path(table)
    return {
        str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*.parquet")
    }


def count_files_per_dir(table: Table) -> Counter:
    return Counter(name.rpartition("/")[0] for name in list_data_files(table))


def list_catalog_partitions(table: Table) -> set[str]:
    """List the partitions registered in the catalog, formatted as directory paths."""
    return {
        name
        for [name] in table.spark.sql(f"SHOW PARTITIONS {table.identifier}").collect()
    }


def list_database_tables(table: Table) -> set[str]:
    """List table names in the table's database, using a new session to exclude temporary views."""
    tables = table.spark.newSession().sql(f"SHOW TABLES IN `{table.database}`")
    return {row.tableName for row in tables.collect()}


def list_sibling_dirs(table: Table) -> set[str]:
    """List all other directories in the table's database directory."""
    table_dir = get_table_path(table)
    return {path.name for path in table_dir.parent.iterdir() if path != table_dir}


def get_ledger_entries(target: Target, run: Run | None = None) -> Counter:
    """Return the partition specs and row counts recorded in the ledger for the target."""
    return collect_row_counts(target.entries(run), "hivepartition", "n_rows")


def get_physical_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration within a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame inserted into a table."""
    original_insert, plans = Table._insert, []

    def capture_plan_and_insert(table: Table, clause: str, df: DataFrame) -> None:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_insert(table, clause, df)

    with mock.patch.object(Table, "_insert", capture_plan_and_insert):
        yield plans


def is_ledger_write(statement: str) -> bool:
    return statement.startswith(("INSERT", "ALTER")) and "load_ledger" in statement


def write_uncommitted_rows(table: Table, df: DataFrame) -> None:
    """Write `df` as completed task output to simulate an append killed before job commit."""
    task_dir = (
        get_table_path(table) / "_temporary" / "0" / "task_202403010000_0001_m_000000"
    )
    df.write.parquet(
        str(task_dir), partitionBy=list(table.describe().partition_columns)
    )


def execute(spark: SparkSession, url: str, *statements: str) -> None:
    """Execute SQL statements in a relational database over JDBC."""
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def query_extracts(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = query_extracts(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_round_float, expected_row))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by all columns, with floating-point columns as the last sort keys."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*table.to_pydict().values(), strict=True))


def _round_float(value: object) -> object:
    """Wrap floats in `pytest.approx`, since floating-point sums depend on summation order."""
    return (
        pytest.approx(value, rel=5e-10, nan_ok=True)
        if isinstance(value, float)
        else value
    )
