"""Prepare DataFrames for writing: conform to the target schema and limit files per partition."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, StructField, StructType, VariantType

from tableferry.functions.partitions import (
    DEFAULT_PARTITION,
    partition_key,
    format_partition_value,
)
from tableferry.functions.sql import column
from tableferry.operators.manifest import build_manifest

log = logging.getLogger(__name__)

# Approximate number of rows needed for each additional writer task in a partition.
ROWS_PER_WRITER = 100_000

# Warn when the file limit would produce files larger than this.
LARGE_FILE_BYTES = 2 * 1024**3

# Large partitions are divided so that each task gets about this many splits, to balance the load.
_SPLITS_PER_TASK = 4

# Spark estimates sources of unknown size, such as database tables, at exabytes.
_UNKNOWN_BYTES = 2**56


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with nulls."""
    source_fields = {field.name.lower(): field for field in df.schema.toNullable()}

    def conform_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        source_col = column(source_field.name) if source_field else lit(None)
        if source_field == target_field:
            return source_col
        return source_col.cast(target_field.dataType).alias(
            target_field.name, metadata=target_field.metadata
        )

    return df.select([conform_column(field) for field in schema.toNullable()])


def repartition_for_write(
    df: DataFrame,
    partition_cols: Sequence[str],
    max_files: int | None,
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """Repartition `df` so that at most `max_files` tasks write to each table partition.

    The plan depends only on the arguments, never on the size or type of the source. It uses one
    shuffle, so the limit does not reduce read parallelism. When a limit is set, rows are first
    counted per partition, so small partitions get one file and skewed ones get multiple writers.

    Args:
        partition_cols: The partition columns whose values vary within `df`.
        max_files: If `None`, adaptive query execution (AQE) splits large partitions by size, and
            writes to a single directory skip the shuffle.
        manifest_df: An exact or approximate manifest of `df`, if one is already available.
    """
    df = _normalize_default_partition(df, partition_cols)
    if max_files is None:
        return (
            df.hint("rebalance", *map(column, partition_cols)) if partition_cols else df
        )
    if not partition_cols:
        _warn_of_large_files(df, max_files)
        # There are at most `max_files` salt values, and AQE coalesces small shuffle partitions.
        return df.repartition(_writer_salt(df, lit(max_files)))

    partition_hash = F.hash(partition_key(partition_cols))
    n_tasks = _n_tasks(df, max_files)
    manifest_df = (
        build_manifest(df, partition_cols) if manifest_df is None else manifest_df
    )
    n_writers = _writers_per_partition(
        manifest_df, partition_hash, _SPLITS_PER_TASK * n_tasks, max_files
    )
    return df.repartitionById(
        n_tasks, pmod(partition_hash, lit(n_tasks)) + _writer_salt(df, n_writers)
    )


def _normalize_default_partition(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Map default partition values to null so a task does not open the same file per variant."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}.intersection(
        partition_cols
    )
    default = lit(DEFAULT_PARTITION)
    normalized_cols = {
        name: nullif(format_partition_value(column(name)), default)
        for name in string_cols
    }
    return df.withColumns(normalized_cols) if normalized_cols else df


def _writer_salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a deterministic salt that assigns each row to one of its partition's writers.

    Hashing the row values spreads rows from the same input task, and hashing the Spark partition id
    spreads duplicate rows. Unlike a random salt, the assignment is stable when tasks are recomputed.
    """
    hashable_cols = (
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    )
    return pmod(F.hash(spark_partition_id(), *hashable_cols), n_salts)


def _writers_per_partition(
    manifest_df: DataFrame, partition_hash: Column, n_splits: int, max_files: int
) -> Column:
    """Return the number of writers for each row's partition, from 1 to `max_files`.

    The target split size is at least the total row count divided by `n_splits`. Fewer than
    `n_splits` partitions can exceed that size, so only that many row counts are collected.
    """
    counts_df = (
        manifest_df.rollup(partition_hash)
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 0")
    )
    top_counts = dict(counts_df.orderBy(desc("n_rows")).limit(n_splits).collect())
    rows_per_split = max(top_counts.pop(None, 0) / n_splits, ROWS_PER_WRITER)

    hashes_by_writer_count = defaultdict(list)
    for hash_value, n_rows in top_counts.items():
        hashes_by_writer_count[
            min(math.ceil(n_rows / rows_per_split), max_files)
        ].append(hash_value)
    cases = (
        when(partition_hash.isin(hashes), n)
        for n, hashes in hashes_by_writer_count.items()
        if n > 1
    )
    return coalesce(*cases, lit(1))


def _n_tasks(df: DataFrame, max_files: int) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism, max_files)


def _warn_of_large_files(df: DataFrame, max_files: int) -> None:
    """Warn if the `explain("cost")` size estimate implies large files. The plan is unaffected."""
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if max_files * LARGE_FILE_BYTES < n_bytes < _UNKNOWN_BYTES:
        log.warning(
            "only %d tasks will write about %d bytes; raise max_files",
            max_files,
            n_bytes,
        )
