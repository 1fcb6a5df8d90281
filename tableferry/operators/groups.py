"""Join and aggregation helpers that stay parallel when group sizes are heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

# Number of salt buckets per group.
_N_SALTS = 256


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a lookup aggregated by that key.

    Adaptive query execution splits a skewed key only if both join sides come directly from a
    shuffle, but an aggregate would reuse its existing partitioning. Packing the join key into a
    struct forces a new shuffle. The keys of `lookup_df` must not be null.
    """
    key_struct = struct(*key).alias("_key")
    lookup_df = lookup_df.select("*", key_struct).drop(*key)
    return df.select("*", key_struct).join(lookup_df, "_key", how).drop("_key")


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row, grouping by `group_cols`.

    A plain window would shuffle an entire group to one task. Instead, each group is pre-aggregated
    by salt bucket, a window merges the partial aggregates, and rows are joined back to their bucket.

    Args:
        id_col: A column that identifies rows within a group, used to derive the salt.
        aggregations: Maps each output column to an aggregate function and its input expression. The
            function must be able to merge its own partial results, like `sum` or `min`.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(id_col), lit(_N_SALTS)))
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()
    ]
    group_window = Window.partitionBy(*group_cols)
    final_aggs = {
        name: agg_fn(col(name)).over(group_window)
        for name, (agg_fn, _) in aggregations.items()
    }
    totals_df = (
        salted_df.groupBy(*group_cols, "_salt")
        .agg(*partial_aggs)
        .withColumns(final_aggs)
    )
    return salted_df.join(totals_df, [*group_cols, "_salt"]).drop("_salt")
