"""Partition manifests, represented as DataFrames because a table may have millions of partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegralType

from tableferry.functions.partitions import format_partition_value
from tableferry.functions.sql import column

# Values of these types map one-to-one to partitions, so they can be formatted after grouping.
_PLAIN_TYPES = (BooleanType, DateType, DecimalType, IntegralType)


def build_manifest(
    df: DataFrame, partition_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per partition of `df`: its formatted values, `n_rows` and any `aggregates`.

    Without partition columns, the result always has exactly one row. For a stored table, row counts
    come from the Parquet footers, so no data is scanned.
    """
    formatted_values = {
        name: format_partition_value(column(name)) for name in partition_columns
    }
    plain_columns = {
        field.name for field in df.schema if isinstance(field.dataType, _PLAIN_TYPES)
    }
    group_keys = [
        column(name) if name in plain_columns else formatted_values[name].alias(name)
        for name in partition_columns
    ]
    return (
        df.groupBy(*group_keys)
        .agg(count("*").alias("n_rows"), *aggregates)
        .withColumns(formatted_values)
    )
