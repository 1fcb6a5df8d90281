"""File listings and partition storage statistics for a live warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace

from tableferry.catalog.table import Table
from tableferry.functions.files import parent_folder
from tableferry.functions.partitions import parse_partition_path


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively list the files under `root_dir`, in the schema the storage audits expect.

    Listing runs on the executors and does not open any files. As with any table read, hidden and
    zero-byte files are skipped.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root_dir)
    )
    return files_df.select(
        regexp_replace("path", r"^\w+:(//[^/]*)?", "").alias("file_path"),
        col("length").alias("size_bytes"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def partition_files(table: Table) -> DataFrame:
    """Return the partition values as strings, `n_files` and `n_bytes` per non-empty partition."""
    info = table.describe()
    return (
        list_files(table.spark, info.location)
        .groupBy(parent_folder(col("file_path")).alias("_folder"))
        .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
        .select(
            *parse_partition_path(col("_folder"), info.partition_columns),
            "n_files",
            "n_bytes",
        )
    )
