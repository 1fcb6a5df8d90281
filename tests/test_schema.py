"""Tests for lossless type widening and for layout and policy validation."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tableferry import Layout, LayoutError, Policy
from tableferry.plans.schema import common_type, common_type_name
from tests.support import collect_row_counts, make_row_counts, make_df

DECIMALS = st.integers(1, 38).flatmap(
    lambda precision: st.builds(
        DecimalType, st.just(precision), st.integers(0, precision)
    )
)


@pytest.mark.parametrize(
    ("left", "right", "common"),
    [
        (StringType(), StringType(), StringType()),
        (ByteType(), LongType(), LongType()),
        (FloatType(), DoubleType(), DoubleType()),
        (IntegerType(), FloatType(), DoubleType()),
        (LongType(), DecimalType(5, 2), DecimalType(21, 2)),
        (LongType(), DoubleType(), None),
        (DecimalType(5, 2), DoubleType(), None),
        (DecimalType(38, 0), DecimalType(2, 1), None),
        (IntegerType(), StringType(), None),
        (TimestampNTZType(), TimestampType(), None),
    ],
    ids=str,
)
def test_common_type_exists_only_for_lossless_widening(left, right, common):
    assert common_type(left, right) == common_type(right, left) == common


@given(DECIMALS, DECIMALS)
def test_common_decimal_preserves_integer_digits_and_scale(left, right):
    integer_digits = max(dtype.precision - dtype.scale for dtype in (left, right))
    scale = max(left.scale, right.scale)

    common = common_type(left, right)

    if integer_digits + scale > 38:
        assert common is None
    else:
        assert (common.precision - common.scale, common.scale) == (
            integer_digits,
            scale,
        )


def test_dry_runs_and_loads_agree_on_every_pair_of_types(spark):
    type_names = (
        "tinyint smallint int bigint float double string date decimal(5,2)".split()
    )
    types = {
        name: DataType.fromDDL(name)
        for name in [*type_names, "decimal(38,0)", "decimal(19,19)"]
    }
    pairs_df = make_df(spark, "a string, b string", *product(types, types))

    result_df = pairs_df.withColumn("common", common_type_name(pairs_df.a, pairs_df.b))

    expected = {
        (a, b): common_type(types[a], types[b]) for a, b in product(types, types)
    }
    assert collect_row_counts(result_df) == make_row_counts(
        *(
            (*pair, common and common.simpleString())
            for pair, common in expected.items()
        )
    )


def test_max_files_must_be_at_least_one():
    with pytest.raises(ValueError, match="at least 1"):
        Policy(max_files=0)


def test_keep_history_requires_load_date_column(warehouse):
    with pytest.raises(LayoutError, match="load-date column"):
        warehouse.target("a.b", "c.d", Layout.by("city"), Policy(keep_history=True))


def test_load_date_column_cannot_duplicate_source_partition_column():
    with pytest.raises(LayoutError, match="repeated"):
        Layout.by_load_date("DAY", "day").check(["id", "day"])
