"""Tests that run the built-in jobs on sample extracts and compare with independent results."""

from __future__ import annotations

from itertools import pairwise

import pytest

from tableferry.jobs import (
    audits,
    partitions,
    planning,
)
from tableferry.jobs.registry import discover_jobs
from tableferry.jobs.sql_parts import partition_sql
from tests.support import get_physical_plan, query_extracts

APPROXIMATE_JOBS = {
    partitions.approx_partition_counts,
    partitions.approx_hot_partition_values,
    partitions.approx_read_bounds,
}

METADATA_JOBS = discover_jobs(planning, audits)

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_control_resolve_does_not_read_credentials(spark, data_dir):
    plan = get_physical_plan(planning.control_resolve(spark, data_dir))

    assert "msl_host" in plan
    assert "msl_user" not in plan
    assert "msl_passwd" not in plan


def test_estimated_partition_counts_are_within_five_percent(spark, data_dir):
    estimates = dict(partitions.approx_partition_counts(spark, data_dir).collect())

    assert estimates.keys() == {
        ",".join(layout) for layout in partitions.CANDIDATE_LAYOUTS
    }
    for layout, estimate in estimates.items():
        exact_count = len(_partition_sizes(data_dir, *layout.split(",")))
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_hot_partition_values_include_all_frequent_and_no_rare_values(spark, data_dir):
    hot_values = partitions.approx_hot_partition_values(spark, data_dir).collect()

    for name in ("open_id", "student_id", "session_id"):
        sizes = _partition_sizes(data_dir, name)
        total = sum(sizes.values())
        estimates = {
            (value,): n_rows for column, value, n_rows in hot_values if column == name
        }
        assert estimates.keys() >= {
            value for value, size in sizes.items() if size >= total / 100
        }
        for value, estimate in estimates.items():
            assert sizes[value] >= total / 200
            assert estimate == pytest.approx(sizes[value], abs=total / 200)


def test_read_bounds_split_events_into_balanced_ranges(spark, data_dir):
    ranges = sorted(partitions.approx_read_bounds(spark, data_dir).collect())
    ids = query_extracts(data_dir, "SELECT event_id FROM app_event")[
        "event_id"
    ].to_pylist()

    assert [row.range_no for row in ranges] == list(range(1, 17))
    assert (ranges[0].lower_bound, ranges[-1].upper_bound) == (None, None)
    assert all(
        left.upper_bound == right.lower_bound for left, right in pairwise(ranges)
    )
    bounds = [min(ids), *(row.upper_bound for row in ranges[:-1]), max(ids) + 1]
    for row, (lower, upper) in zip(ranges, pairwise(bounds), strict=True):
        assert row.n_rows == sum(lower <= key < upper for key in ids)
        assert row.n_rows == pytest.approx(len(ids) / 16, abs=len(ids) / 100 + 1)


def _partition_sizes(data_dir: str, *columns: str) -> dict[tuple[str, ...], int]:
    sql = f"""
    SELECT [{", ".join(map(partition_sql, columns))}] AS texts, count(*) AS size
    FROM (SELECT *, event_time::DATE AS event_date FROM app_event)
    GROUP BY ALL
    """
    return {
        tuple(row["texts"]): row["size"]
        for row in query_extracts(data_dir, sql).to_pylist()
    }
