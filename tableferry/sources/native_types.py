"""Lossless mapping of native MySQL column types to warehouse types.

By default the connector maps `tinyint(1)` to a boolean, `year` to a date and `time` to a time of
day, and fails on zero dates. These columns are therefore fetched as strings and decoded here:

    tinyint .. bigint         the same integer type, or the next wider one if unsigned
    bigint unsigned           decimal(20,0)
    bit(1)                    boolean
    bit(n)                    bigint, or decimal(20,0) for 64 bits
    year                      smallint, 0 for the zero year
    decimal(p,s)              the same, or string beyond 38 digits
    time                      decimal(13,6) seconds, since it may be negative or exceed a day
    date                      date, and NAME_text
    datetime, timestamp       timestamp_ntz, and NAME_text

NAME_text preserves the raw value of invalid dates such as `0000-00-00`, so a zero date stays
distinct from null. All other types pass through unchanged: enums, sets and JSON as strings, blobs
as binary.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import conv, get, lit, ltrim, rtrim, split, to_binary, when

from tableferry.errors import ControlError
from tableferry.functions.sql import column
from tableferry.functions.text import DAY_PATTERN, qualified_table_name

# Maps each MySQL integer type to its (signed, unsigned) warehouse types.
INTEGER_TYPES = {
    "tinyint": ("tinyint", "smallint"),
    "smallint": ("smallint", "int"),
    "mediumint": ("int", "int"),
    "int": ("int", "bigint"),
    "integer": ("int", "bigint"),
    "bigint": ("bigint", "decimal(20,0)"),
}

_CALENDAR_TYPES = {
    "date": "date",
    "datetime": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
}

_FETCHED_AS_TEXT = {*INTEGER_TYPES, *_CALENDAR_TYPES, "bit", "year", "decimal", "time"}


@dataclass(frozen=True)
class NativeColumn:
    """A source column with its type as the database declares it, such as `int(10) unsigned`."""

    name: str
    declared: str

    @property
    def family(self) -> str:
        """The base type name, without size or attributes."""
        return re.match(r"\w*", self.declared)[0].lower()

    @property
    def is_integer(self) -> bool:
        """Whether this is an integer column, and so supports range-partitioned reads."""
        return self.family in INTEGER_TYPES

    def fetch_sql(self, quoted_name: str) -> str:
        """Return the SQL expression that selects this column in the format `decode` expects."""
        if self.family not in _FETCHED_AS_TEXT:
            return quoted_name
        expr = f"{quoted_name} + 0" if self.family == "bit" else quoted_name
        return f"CAST({expr} AS CHAR(80)) AS {quoted_name}"


def decode(df: DataFrame, columns: Sequence[NativeColumn]) -> DataFrame:
    """Convert columns fetched with `fetch_sql` to warehouse types."""
    return df.select([expr for col in columns for expr in _decoded(col)])


def decode_printed(export_df: DataFrame, columns: Sequence[NativeColumn]) -> DataFrame:
    """Like `decode`, for an all-string export with bits as binary digits and blobs as hex."""

    def normalize(col: NativeColumn) -> Column:
        text = column(col.name).cast("string")
        if col.family == "bit":
            return conv(text, 2, 10)
        if col.family.endswith(("blob", "binary")):
            return to_binary(text, lit("hex"))
        return text.cast(col.family) if col.family in ("float", "double") else text

    return decode(
        export_df.select([normalize(col).alias(col.name) for col in columns]), columns
    )


def declared_columns(declarations_df: DataFrame, source: str) -> list[NativeColumn]:
    """Look up the columns of `source` (`database.table`) in `declarations_df`, in ordinal order."""
    rows = declarations_df.filter(
        qualified_table_name("msl_dbase", "msl_table") == source
    )
    rows = rows.select("ordinal_position", "column_name", "column_type").collect()
    if not rows:
        raise ControlError(f"no columns are declared for the source {source}")
    sorted_rows = sorted(rows, key=lambda row: row.ordinal_position)
    return [NativeColumn(row.column_name, row.column_type) for row in sorted_rows]


def _decoded(col: NativeColumn) -> list[Column]:
    if col.family not in _FETCHED_AS_TEXT:
        return [column(col.name)]
    text = rtrim(column(col.name))
    if col.family in _CALENDAR_TYPES:
        value = when(
            text.rlike(f"^{DAY_PATTERN}"), text.try_cast(_CALENDAR_TYPES[col.family])
        )
        return [
            value.alias(col.name),
            when(value.isNull(), text).alias(f"{col.name}_text"),
        ]
    value = (
        _time_to_seconds(text) if col.family == "time" else text.cast(_number_type(col))
    )
    return [value.alias(col.name)]


def _number_type(col: NativeColumn) -> str:
    if col.is_integer:
        signed, unsigned = INTEGER_TYPES[col.family]
        return unsigned if "unsigned" in col.declared.lower() else signed
    sizes = [int(size) for size in re.findall(r"\d+", col.declared)]
    if col.family == "bit":
        return {1: "boolean", 64: "decimal(20,0)"}.get(
            sizes[0] if sizes else 1, "bigint"
        )
    if col.family == "decimal":
        precision, scale = [*(sizes or [10]), 0][:2]
        return f"decimal({precision},{scale})" if precision <= 38 else "string"
    return "smallint"


def _time_to_seconds(text: Column) -> Column:
    hours, minutes, seconds = (
        get(split(ltrim(text, lit("-")), ":"), i) for i in range(3)
    )
    total = (
        hours.cast("int") * 3600
        + minutes.cast("int") * 60
        + seconds.cast("decimal(8,6)")
    )
    return when(text.startswith("-"), -total).otherwise(total).cast("decimal(13,6)")
