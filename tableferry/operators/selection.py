"""Filter rows to a list of partitions using predicates that allow partition pruning.

Lists of any length are processed in sorted, fixed-size groups. Each group is converted to simple
predicates on the partition columns that can be pushed down to a metastore, a database or a
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tableferry.functions.partitions import (
    DEFAULT_PARTITION,
    partition_key,
    format_partition_values,
)
from tableferry.functions.sql import quote_name, quote_text
from tableferry.scratch import ScratchDir

PARTITIONS_PER_GROUP = 2000

# Maximum number of date ranges per predicate. Ranges are split at the largest gaps between dates.
_MAX_DAY_RANGES = 16

# Types for which each partition string maps to exactly one value.
_EXACT_TYPES = (BooleanType, DecimalType, IntegralType, TimestampNTZType)


@dataclass(frozen=True)
class PartitionGroup:
    """A batch of partitions, each identified by its string values for the partition `columns`."""

    columns: Sequence[str]
    partitions: Sequence[Sequence[str]]

    def select(
        self, rows: DataFrame, timestamp_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the `rows` that belong to one of this group's partitions.

        Args:
            timestamp_columns: Maps each derived date partition column to its timestamp column,
                so the filter can be pushed down to a column that exists in the source.
        """
        if not self.columns:
            return rows
        if not self.partitions:
            return rows.filter(lit(False))
        column_types = {field.name.lower(): field.dataType for field in rows.schema}
        for name, texts in zip(self.columns, zip(*self.partitions), strict=True):
            filter_column = (timestamp_columns or {}).get(name, name)
            data_type = column_types[filter_column.lower()]
            use_day_ranges = filter_column != name or isinstance(data_type, DateType)
            rows = rows.filter(
                (_day_range_predicate if use_day_ranges else _in_list_predicate)(
                    filter_column, data_type, set(texts)
                )
            )
        # Filter on the exact key, since per-column predicates also match other value combinations
        # and a database may compare case-insensitively.
        keys = (
            f"array({', '.join(map(quote_text, texts))})" for texts in self.partitions
        )
        keyed_df = rows.select("*", partition_key(self.columns).alias("_partition"))
        return keyed_df.filter(f"_partition IN ({', '.join(keys)})").drop("_partition")


def iter_partition_groups(
    partitions: DataFrame, columns: Sequence[str]
) -> Iterator[PartitionGroup]:
    """Lazily yield a manifest's partition groups. An unpartitioned table yields a single group."""
    if not columns:
        yield PartitionGroup(columns, [()])
        return
    values_df = partitions.select(
        struct(*format_partition_values(columns)).alias("texts")
    ).orderBy("texts")
    for batch in batched(values_df.toLocalIterator(), PARTITIONS_PER_GROUP):
        yield PartitionGroup(columns, [row.texts for row in batch])


def map_partition_groups(
    scratch: ScratchDir,
    partitions: DataFrame,
    columns: Sequence[str],
    compute: Callable[[PartitionGroup], DataFrame],
) -> DataFrame:
    """Apply `compute` to each partition group and union the results.

    Each result is materialized before the next group starts, so no query plan contains the
    predicates of more than one group.
    """
    groups = iter_partition_groups(partitions, columns)
    materialized_dfs = []
    current_df = compute(next(groups, PartitionGroup(columns, [])))
    for group in groups:
        materialized_dfs.append(scratch.store(current_df))
        current_df = compute(group)
    return reduce(DataFrame.union, materialized_dfs, current_df)


def _in_list_predicate(name: str, data_type: DataType, texts: set[str]) -> Column:
    if isinstance(data_type, StringType):
        literals = map(
            quote_text, sorted(texts | {""} if DEFAULT_PARTITION in texts else texts)
        )
    elif isinstance(data_type, _EXACT_TYPES):
        literals = (
            _typed_literal(text, data_type)
            for text in sorted(texts - {DEFAULT_PARTITION})
        )
    else:
        return lit(True)
    in_list = ", ".join(literals)
    return _or_predicates(
        [f"{quote_name(name)} IN ({in_list})"] if in_list else [], name, texts
    )


def _day_range_predicate(name: str, data_type: DataType, texts: set[str]) -> Column:
    days = np.sort(np.array(list(texts - {DEFAULT_PARTITION}), "datetime64[D]"))
    gaps = np.diff(days).astype(int)
    largest_gap_indices = np.argsort(-gaps, kind="stable")[: _MAX_DAY_RANGES - 1]
    range_predicates = [
        f"{quote_name(name)} >= {_typed_literal(str(day_range[0]), data_type)} "
        f"AND {quote_name(name)} < {_typed_literal(str(day_range[-1] + 1), data_type)}"
        for day_range in np.split(
            days, np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1]) + 1
        )
        if len(day_range)
    ]
    return _or_predicates(range_predicates, name, texts)


def _or_predicates(conditions: list[str], name: str, texts: set[str]) -> Column:
    if DEFAULT_PARTITION in texts:
        conditions = [*conditions, f"{quote_name(name)} IS NULL"]
    return expr(" OR ".join(conditions))


def _typed_literal(text: str, data_type: DataType) -> str:
    return f"CAST({quote_text(text)} AS {data_type.simpleString()})"
