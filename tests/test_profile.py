"""Tests for partition column profiling, compared with counts computed in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest

from tableferry.functions.partitions import DEFAULT_PARTITION, format_partition_location
from tableferry.functions.text import format_hour
from tableferry.operators.profile import (
    find_colliding_values,
    estimate_partition_counts,
    find_hot_values,
    profile_columns,
)
from tests.support import collect_row_counts, make_row_counts, make_df

N_ROWS = 60_000


@pytest.fixture(scope="module")
def long_tail() -> list[tuple]:
    """Rows with cardinality far above sketch capacity and a few values near the hot threshold."""
    values = (
        ["third"] * 20_000 + ["just hot"] * 600 + ["just cold"] * 299 + [None, ""] * 300
    )
    values += map(str, range(N_ROWS - len(values)))
    random.Random(1).shuffle(values)
    return [(value, index % 3 or None) for index, value in enumerate(values)]


def test_profile_uses_lower_median_and_groups_null_with_empty_string(spark):
    values = [None, "", "a", "A", "A", "A", *["a "] * 4]
    df = make_df(spark, "text string, number int", *((value, 1) for value in values))

    assert collect_row_counts(
        profile_columns(df, df.columns, small_rows=4)
    ) == make_row_counts(("text", 4, 2, 4, 2, 3), ("number", 1, 0, 10, 10, 0))


def test_profile_handles_empty_dataframe(spark):
    assert collect_row_counts(
        profile_columns(make_df(spark, "a int"), ["a"])
    ) == make_row_counts(("a", 0, 0, None, None, 0))


def test_finds_hot_values_in_long_tail_distribution(spark, long_tail):
    hot_values_df = find_hot_values(
        make_df(spark, "a string, b int", *long_tail), ["a"]
    )

    exact_counts = Counter(value or DEFAULT_PARTITION for value, _ in long_tail)
    expected = {
        value: exact_counts[value] for value in ("third", "just hot", DEFAULT_PARTITION)
    }
    assert dict(hot_values_df.drop("column_name").collect()) == pytest.approx(
        expected, abs=N_ROWS / 200
    )


def test_partition_count_estimates_include_tuples_with_nulls(spark, long_tail):
    df = make_df(spark, "a string, b int", *long_tail)

    estimates_df = estimate_partition_counts(df, [["b"], ["a", "b"]])

    expected = {"b": 3, "a,b": len({(a or None, b) for a, b in long_tail})}
    assert dict(estimates_df.collect()) == pytest.approx(expected, rel=0.05)


def test_values_collide_by_case_and_trailing_space_but_not_by_leading_space(spark):
    df = make_df(spark, "a string", ("web",), ("web",), ("Web ",), (" web",), ("app",))

    assert collect_row_counts(find_colliding_values(df, ["a"])) == make_row_counts(
        ("a", "web", 2, "web", 2), ("a", "Web ", 1, "web", 2)
    )


def test_partition_location_preserves_hour_in_session_dst_gap(spark):
    df = make_df(spark, "seen timestamp_ntz", (datetime(2024, 3, 10, 2, 59),), (None,))

    hours_df = df.select(format_hour(df.seen).alias("hour"))

    assert collect_row_counts(
        hours_df.select(format_partition_location("/t", ["hour"]).alias("folder"))
    ) == make_row_counts(
        ("/t/hour=2024-03-10 02%3A00%3A00",), (f"/t/hour={DEFAULT_PARTITION}",)
    )
