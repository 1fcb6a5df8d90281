"""Profiling candidate partition columns before choosing a layout. Each profile takes one scan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    lower,
    rtrim,
    struct,
    when,
    xxhash64,
)

from tableferry.functions.partitions import DEFAULT_PARTITION, format_partition_values
from tableferry.functions.sql import column

# 2^15 HyperLogLog buckets give a standard error of about 0.6%.
_LOG2_BUCKETS = 15


def profile_columns(
    df: DataFrame, columns: Sequence[str], small_rows: int = 100
) -> DataFrame:
    """Compute the exact partition count and size statistics for each candidate in `columns`.

    The median is computed from a histogram of partition sizes. N rows produce fewer than sqrt(2N)
    distinct sizes, so the window stays small even with billions of partitions.

    Returns:
        One row per `column_name`: `n_partitions`, `n_default_rows`, `largest_rows`, `median_rows`
        (the lower median), and `n_small_partitions` (those with fewer than `small_rows` rows).
    """
    size = col("size")
    frequency = col("frequency")
    column_window = Window.partitionBy("column_name")
    cumulative_count = F.sum(frequency).over(column_window.orderBy(size))
    at_or_above_median = 2 * cumulative_count >= F.sum(frequency).over(column_window)
    # Zero-frequency placeholders ensure every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("frequency")
    )
    return (
        _value_counts(df, columns)
        .groupBy("column_name", size)
        .agg(
            F.count("*").alias("frequency"),
            bool_or(col("value") == DEFAULT_PARTITION).alias("of_default"),
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("past_middle", at_or_above_median)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("n_partitions"),
            F.max(when(col("of_default"), size).otherwise(0)).alias("n_default_rows"),
            F.max(size).alias("largest_rows"),
            F.min(when(col("past_middle"), size)).alias("median_rows"),
            F.sum(when(size < small_rows, frequency).otherwise(0)).alias(
                "n_small_partitions"
            ),
        )
    )


def estimate_partition_counts(
    df: DataFrame, layouts: Sequence[Sequence[str]]
) -> DataFrame:
    """Estimate `n_partitions` for each `layout`. Only fixed-size sketches are shuffled."""
    hashes = {
        ",".join(layout): xxhash64(*format_partition_values(layout))
        for layout in layouts
    }

    def estimate_cardinality(layout: str) -> Column:
        count = hll_sketch_estimate(hll_sketch_agg(column(layout), _LOG2_BUCKETS))
        return struct(lit(layout).alias("layout"), count.alias("n_partitions"))

    # Hash in a separate projection because sketch arguments are evaluated without codegen.
    return (
        df.select([hash_expr.alias(layout) for layout, hash_expr in hashes.items()])
        .agg(array(*map(estimate_cardinality, hashes)).alias("all"))
        .select(inline("all"))
    )


def find_hot_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the values in each of `columns` that account for at least `share` of the rows.

    All such values are returned, and none below half that share. Only frequent-item sketches are
    shuffled, sized to keep the count error below `share / 20` of the total row count.

    Returns:
        `column_name`, `partition_value` and the estimated `n_rows`.
    """
    n_candidates = lit(math.ceil(2 / share))
    n_counters = lit(math.ceil(70 / share))

    def estimate_top_k(name: str) -> Column:
        top_k = call_function("approx_top_k", column(name), n_candidates, n_counters)
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    return (
        df.select(*format_partition_values(columns))
        .agg(
            F.count("*").alias("total"),
            array(*map(estimate_top_k, columns)).alias("all"),
        )
        .select("total", inline("all"))
        .select(
            "total", "column_name", inline("top").alias("partition_value", "n_rows")
        )
        .filter(col("n_rows") >= col("total") * (0.75 * share))
        .drop("total")
    )


def find_colliding_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the values in each of `columns` that differ only in case or trailing spaces.

    These map to distinct directories on HDFS, but the Hive metastore's backing database usually
    ignores trailing spaces and rejects the second partition. Some file systems also ignore case.

    Returns:
        `column_name`, `partition_value`, `n_rows`, `folded_value` (the normalized value) and
        `n_spellings` (the number of distinct values that normalize to it).
    """
    # Each window partition holds only the distinct variants of a value, regardless of row count.
    variant_window = Window.partitionBy("column_name", "folded_value")
    return (
        _value_counts(df, columns)
        .withColumn("folded_value", lower(rtrim("value")))
        .withColumn("n_spellings", F.count("*").over(variant_window))
        .filter("n_spellings > 1")
        .withColumnsRenamed({"value": "partition_value", "size": "n_rows"})
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (`size`) for each `column_name` and formatted partition `value`."""
    return (
        df.select(*format_partition_values(columns))
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("size"))
    )
