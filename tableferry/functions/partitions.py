"""Formatting and parsing of partition values, ledger partition specs and partition paths."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    element_at,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from tableferry.functions.sql import column

# The partition that holds both null and empty values.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The partition spec recorded in the ledger for an unpartitioned table.
UNPARTITIONED = "null"

# Characters that are percent-encoded (%XX) in Hive-style partition paths.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def format_partition_value(value: Column) -> Column:
    """Cast `value` to a string, mapping null and empty to the default partition. Idempotent."""
    value_str = value.cast("string")
    return when(value_str != "", value_str).otherwise(DEFAULT_PARTITION)


def format_partition_values(columns: Sequence[str]) -> list[Column]:
    """Apply `format_partition_value` to each column, preserving the column names."""
    return [format_partition_value(column(name)).alias(name) for name in columns]


def partition_key(columns: Sequence[str]) -> Column:
    """Return a row's formatted partition values as an array, for use as a grouping or join key."""
    return array(*(format_partition_value(column(name)) for name in columns))


def format_partition_spec(columns: Sequence[str]) -> Column:
    """Return the unescaped spec `c1='v1', c2='v2'`, or the string `null` if unpartitioned."""
    if not columns:
        return lit(UNPARTITIONED)
    items = [
        concat(lit(f"{name}='"), format_partition_value(column(name)), lit("'"))
        for name in columns
    ]
    return concat_ws(", ", *items)


def format_partition_location(table_path: str, columns: Sequence[str]) -> Column:
    """Return a partition's location for reports, escaping only colons, which HDFS forbids."""
    levels = [
        concat(lit(f"{name}="), format_partition_value(column(name)))
        for name in columns
    ]
    return replace(concat_ws("/", lit(table_path), *levels), lit(":"), lit("%3A"))


def format_partition_path(partition: Mapping[str, str]) -> str:
    """Return `c1=v1/c2=v2`, escaped exactly as Spark escapes partition paths on write."""
    return "/".join(
        f"{_escape(name)}={_escape(value)}" for name, value in partition.items()
    )


def _escape(text: str) -> str:
    return _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)


def unescape(text: Column) -> Column:
    """Decode `%00` to `%7F` in one pass, leaving plus signs and other percent signs unchanged."""
    escaped = regexp_replace(text, "%(?![0-7][0-9A-Fa-f])", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def parse_partition_path(path: Column, columns: Sequence[str]) -> list[Column]:
    """Parse one string value per partition column from the trailing segments of `path`."""
    return [
        unescape(substring_index(element_at(split(path, "/"), level), "=", -1)).alias(
            name
        )
        for level, name in enumerate(columns, start=-len(columns))
    ]
