"""Load planning based on the source schema and the state of the target table."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    greatest,
    isnotnull,
    regexp_extract,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from tableferry.catalog.table import TableInfo
from tableferry.errors import LayoutError, SchemaError
from tableferry.plans.spec import Layout

# Decimal precision required by each integer type, narrowest type first.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}

# Types that can be cast to double without losing precision.
_EXACT_AS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}

_MAX_DECIMAL_DIGITS = 38


class Action(StrEnum):
    """The action taken by a load. The last two only occur when a run is restarted."""

    CREATE = "create"
    RELOAD = "reload"
    EVOLVE = "evolve"
    ADD_COLUMNS = "add_columns"
    WIDEN = "widen"
    RECORD_ONLY = "record_only"
    ALREADY_DONE = "already_done"


@dataclass(frozen=True)
class LoadPlan:
    """The action to take and the resulting target schema."""

    action: Action
    schema: StructType


def plan_load(
    source_schema: StructType,
    target: TableInfo | None,
    layout: Layout,
    keep_history: bool,
) -> LoadPlan:
    """Plan a load into `target`. `source_schema` includes the load date column, if any.

    A target without history holds a single snapshot. New columns or a layout change trigger a
    rebuild from the source, and a reload adopts the source types because all data is overwritten.
    A target with history has new columns added instead, and its types are only ever widened. In
    both cases, columns dropped from the source are retained unless the target is rebuilt.

    Raises:
        LayoutError: The target's history is stored in a different layout.
        SchemaError: A column's existing and incoming types have no lossless common type.
    """
    if target is None:
        return LoadPlan(Action.CREATE, source_schema)
    if not keep_history:
        new_columns = set(source_schema.names) - set(target.schema.names)
        if new_columns or target.partition_columns != layout.partition_columns:
            return LoadPlan(Action.EVOLVE, source_schema)
        source_types = {field.name: field.dataType for field in source_schema}
        fields = [
            _with_data_type(field, source_types.get(field.name, field.dataType))
            for field in target.schema
        ]
        return LoadPlan(Action.RELOAD, StructType(fields))

    require_layout(target, layout)
    schema = merge_schemas(target.schema, source_schema)
    if schema.fields[: len(target.schema)] != target.schema.fields:
        return LoadPlan(Action.WIDEN, schema)
    return LoadPlan(
        Action.RELOAD if schema == target.schema else Action.ADD_COLUMNS, schema
    )


def merge_schemas(first: StructType, second: StructType) -> StructType:
    """Merge two schemas, widening shared columns and appending those found only in `second`.

    Raises:
        SchemaError: A shared column has no lossless common type.
    """
    # Match names case-insensitively, as the catalog rejects names that differ only in case.
    remaining = {field.name.lower(): field for field in second}
    widened = [
        _widen_field(field, remaining.pop(field.name.lower(), field)) for field in first
    ]
    return StructType([*widened, *remaining.values()])


def require_layout(target: TableInfo, layout: Layout) -> None:
    """Raise `LayoutError` unless the existing table's partition columns match `layout`."""
    actual = list(target.partition_columns)
    expected = list(layout.partition_columns)
    if [name.lower() for name in actual] != [name.lower() for name in expected]:
        raise LayoutError(
            f"the target is partitioned by {actual}, not {expected}; see change_layout"
        )


def common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest type that both types widen to losslessly, or `None` if there is none."""
    if left.simpleString() == right.simpleString():
        return left
    if left in _INTEGER_DIGITS and right in _INTEGER_DIGITS:
        return max(left, right, key=_INTEGER_DIGITS.get)
    if {left, right} <= _EXACT_AS_DOUBLE:
        return DoubleType()
    decimals = [_as_decimal(left), _as_decimal(right)]
    if None in decimals:
        return None
    scale = max(decimal.scale for decimal in decimals)
    precision = scale + max(decimal.precision - decimal.scale for decimal in decimals)
    return DecimalType(precision, scale) if precision <= _MAX_DECIMAL_DIGITS else None


def common_type_name(left: Column, right: Column) -> Column:
    """Apply the `common_type` rules to columns of type names, for dry runs on schema listings."""
    integers = [data_type.simpleString() for data_type in _INTEGER_DIGITS]
    doubles = [data_type.simpleString() for data_type in _EXACT_AS_DOUBLE]
    (left_digits, left_scale), (right_digits, right_scale) = _integer_digits_and_scale(
        left
    ), _integer_digits_and_scale(right)
    wider = when(left_digits > right_digits, left).otherwise(right)
    scale = greatest(left_scale, right_scale)
    precision = greatest(left_digits, right_digits) + scale
    fits_decimal = isnotnull(left_digits + right_digits) & (
        precision <= _MAX_DECIMAL_DIGITS
    )
    return (
        when(left == right, left)
        .when(left.isin(integers) & right.isin(integers), wider)
        .when(left.isin(doubles) & right.isin(doubles), "double")
        .when(fits_decimal, format_string("decimal(%d,%d)", precision, scale))
    )


def _integer_digits_and_scale(type_name: Column) -> tuple[Column, Column]:
    """Return a type's integer digit count (null unless it is an exact numeric) and its scale."""
    precision, scale = (
        regexp_extract(type_name, r"^decimal\((\d\d?),(\d\d?)\)\z", group).try_cast(
            "int"
        )
        for group in (1, 2)
    )
    integer_digits = (
        when(type_name == dtype.simpleString(), n)
        for dtype, n in _INTEGER_DIGITS.items()
    )
    return coalesce(*integer_digits, precision - scale), zeroifnull(scale)


def _as_decimal(data_type: DataType) -> DecimalType | None:
    if data_type in _INTEGER_DIGITS:
        return DecimalType(_INTEGER_DIGITS[data_type], 0)
    return data_type if isinstance(data_type, DecimalType) else None


def _widen_field(existing: StructField, incoming: StructField) -> StructField:
    data_type = common_type(existing.dataType, incoming.dataType)
    if data_type is None:
        raise SchemaError(
            f"column {existing.name} changed from {existing.dataType.simpleString()} to "
            f"{incoming.dataType.simpleString()}, which could lose values"
        )
    return _with_data_type(existing, data_type)


def _with_data_type(field: StructField, data_type: DataType) -> StructField:
    if data_type.simpleString() == field.dataType.simpleString():
        return field
    return StructField(field.name, data_type, field.nullable, field.metadata)
