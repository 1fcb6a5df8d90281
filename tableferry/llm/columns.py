"""Helpers for adding computed columns, including Python UDFs that run on the executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tableferry.scratch import new_scratch_path
from tableferry.storage import StoragePath

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()

# Bytes to process at a time, since vectorized code needs several times its input size in memory.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_executors(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared scratch directory.

    Also caps the session's Arrow batch size unless a limit is already configured. Several copies
    of each batch are held off-heap, where executors have little memory available.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = StoragePath(spark, f"{new_scratch_path(spark, 'package')}.zip")
    path.write(buffer.getvalue())
    sc.addPyFile(str(path))
    _contexts_with_package.add(sc)


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that passes each input column to `func` as an Arrow array."""
    prepare_executors(SparkSession.active())

    def apply_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(apply_batch, return_type)


def make_elementwise_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that applies `func` to each value in an Arrow batch, preserving nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_elementwise(values: pa.Array) -> pa.Array:
        results = [func(value.as_py()) if value.is_valid else None for value in values]
        return pa.array(results, arrow_type)

    return make_batch_udf(apply_elementwise, return_type)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` over a string or binary array, never splitting a value."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(values):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + max_bytes, side="right")
        )
        yield slice(start, stop)
        start = stop


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def to_utf8(column: str | Column) -> Column:
    """Return the result of `sanitize_text` as UTF-8 bytes."""
    return sanitize_text(column).cast("binary")


def compress_zstd(content: Column) -> Column:
    """Compress bytes to a Zstandard frame, which is smaller than shuffle-compressed text."""

    def compress(values: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(value.as_py()) for value in values], pa.binary()
        )

    return make_batch_udf(compress, "binary")(content)


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of `struct_column` as a column, replacing any column with the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
