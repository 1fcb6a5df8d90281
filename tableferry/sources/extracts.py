"""Readers for table extracts, each stored as a `NAME.parquet` file or subdirectory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog.ledger import ENTRY_COLUMNS
from tableferry.plans.control import CONTROL_COLUMNS

# Metadata tables have fixed schemas. Source table schemas are always read from the files.
SCHEMAS = {
    "load_control": "control_id bigint, "
    + ", ".join(f"{name} string" for name in CONTROL_COLUMNS),
    "load_ledger": ", ".join(f"{name} string" for name in ENTRY_COLUMNS),
    "source_columns": (
        "msl_dbase string, msl_table string, column_name string, ordinal_position int, "
        "data_type string"
    ),
    "source_declarations": (
        "msl_dbase string, msl_table string, column_name string, ordinal_position int, "
        "column_type string, key_position int"
    ),
    "target_columns": (
        "hv_dbase string, hv_table string, column_name string, ordinal_position int, "
        "data_type string, partition_level int"
    ),
    "catalog_partitions": (
        "hv_dbase string, hv_table string, partition_name string, partition_location string"
    ),
    "warehouse_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the extract of table `name` from `data_dir`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_extracts(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple extracts from `data_dir`, in the order of `names`."""
    return [read_extract(spark, data_dir, name) for name in names]
