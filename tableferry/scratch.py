"""Materialization of intermediate results in the cluster's shared scratch directory.

Materializing a DataFrame truncates its lineage, protects it from executor loss, and gives Spark
accurate size statistics for choosing between a broadcast and a shuffle join.
"""

from __future__ import annotations

import functools
import re
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tableferry.storage import StoragePath


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Without that setting a single-process session gets a temporary folder, and a cluster a folder
    in its SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return _temporary_folder().name
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tableferry_scratch"


@functools.cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tableferry-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage so later changes to its source tables do not affect it."""
    return _write_and_read(
        df.sparkSession, df, new_scratch_path(df.sparkSession, "result")
    )


class ScratchDir:
    """A temporary directory for one operation's intermediate results, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. The result is readable until the `with` block exits."""
        return _write_and_read(self._spark, df, f"{self._folder}/{uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        StoragePath(self._spark, self._folder).remove(recursive=True)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
