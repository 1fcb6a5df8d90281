"""Tests that partition lists of any size select exactly the matching rows and prune the rest."""

from __future__ import annotations

import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import to_date

from tableferry import Layout, load
from tableferry.operators import selection
from tableferry.operators.compaction import compact
from tableferry.operators.incremental import (
    append_new_rows,
    refresh_partitions,
    upsert_modified,
)
from tableferry.operators.manifest import build_manifest
from tableferry.operators.selection import iter_partition_groups
from tests.support import (
    EDGE_CASE_VALUES,
    collect_row_counts,
    make_row_counts,
    make_df,
    get_ledger_entries,
    make_march_run,
    plans_written,
)

# These timestamps format identically in the session time zone, so they share a partition.
DST_OVERLAP_TIMESTAMPS = [
    datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (8, 9)
]
NONCONTIGUOUS_DATES = [date(2024, 1, 1) + timedelta(n * n) for n in range(30)]


def collect_partition_rows(partitions_df, df) -> Counter:
    groups = iter_partition_groups(
        build_manifest(partitions_df, df.columns), df.columns
    )
    return sum((collect_row_counts(group.select(df)) for group in groups), Counter())


@pytest.mark.parametrize("group_size", [100, 7])
def test_selects_partition_rows_regardless_of_group_size(
    spark, monkeypatch, group_size
):
    monkeypatch.setattr(selection, "PARTITIONS_PER_GROUP", group_size)
    partitions = [(value, 1) for value in (*EDGE_CASE_VALUES, None)] + [("a:b", 2)]
    df = make_df(
        spark,
        "key string, level int",
        *partitions,
        ("", 1),
        ("plain", 2),
        ("plain ", 1),
    )

    assert collect_partition_rows(
        make_df(spark, "key string, level int", *partitions), df
    ) == make_row_counts(*partitions, ("", 1))


@pytest.mark.parametrize(
    ("kind", "wanted", "other"),
    [
        ("date", [date.min, date.max, None, *NONCONTIGUOUS_DATES], date(2024, 1, 3)),
        ("boolean", [None], True),
        ("decimal(5,2)", [Decimal("-1.50")], Decimal("1.50")),
        ("double", [1e-9], None),
        ("timestamp", DST_OVERLAP_TIMESTAMPS, None),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_selects_partitions_of_any_data_type(spark, kind, wanted, other):
    partitions_df = make_df(spark, f"key {kind}", *((value,) for value in wanted))

    actual = collect_partition_rows(
        partitions_df, partitions_df.union(make_df(spark, f"key {kind}", (other,)))
    )

    assert actual == collect_row_counts(partitions_df)


def test_scan_is_pruned_when_selecting_over_ten_thousand_partitions(spark, warehouse):
    target = warehouse.target("a.b", "c.d", Layout.by("key"))
    load(
        target,
        make_df(spark, "id int, key long", *enumerate([-1, 7, 10_400, 99_999])),
        make_march_run(1),
    )

    groups = iter_partition_groups(spark.range(10_500).toDF("key"), ["key"])

    input_files = [
        name for group in groups for name in group.select(target.read()).inputFiles()
    ]
    assert sorted(name.split("/")[-2] for name in input_files) == ["key=10400", "key=7"]


def test_refresh_pushes_down_timestamp_range_filters_to_source(
    spark, warehouse, tmp_path
):
    rows = [(1, datetime(2024, 3, 1, 23, 59)), (2, datetime(2024, 3, 2)), (3, None)]
    make_df(spark, "id int, seen timestamp_ntz", *rows).write.parquet(
        str(tmp_path / "source")
    )
    source_df = spark.read.parquet(str(tmp_path / "source")).withColumn(
        "day", to_date("seen")
    )
    target = warehouse.target("a.b", "c.d", Layout.by("day"))

    with plans_written() as plans:
        refresh_partitions(
            target,
            source_df,
            source_df.filter("id != 2"),
            make_march_run(1),
            {"day": "seen"},
        )

    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plans[0])
    assert (
        "GreaterThanOrEqual(seen,2024-03-01T00:00),LessThan(seen,2024-03-02T00:00)"
        in pushed_filters
    )
    assert "IsNull(seen)" in pushed_filters
    assert collect_row_counts(target.read(), "id") == make_row_counts((1,), (3,))


def test_operations_handle_multiple_partition_groups(spark, warehouse, monkeypatch):
    monkeypatch.setattr(selection, "PARTITIONS_PER_GROUP", 2)
    target = warehouse.target("a.b", "c.d", Layout.by("key"))
    initial_df = spark.range(5).selectExpr("id", "1 AS version", "id AS key")
    updated_df = spark.range(10).selectExpr("id", "2 AS version", "(id + 2) % 5 AS key")

    append_new_rows(
        target, initial_df, ["id"], "version", append_run := make_march_run(1)
    )
    upsert_modified(
        target, updated_df, ["id"], "version", upsert_run := make_march_run(2)
    )
    refresh_partitions(target, updated_df, updated_df, refresh_run := make_march_run(3))
    target.table.append(initial_df)

    assert compact(target.table, max_files=1) == 5
    assert collect_row_counts(target.read(), *initial_df.columns) == collect_row_counts(
        updated_df
    ) + collect_row_counts(initial_df)
    for run, n_rows in [(append_run, 1), (upsert_run, 2), (refresh_run, 2)]:
        assert get_ledger_entries(target, run) == make_row_counts(
            *((f"key='{key}'", n_rows) for key in range(5))
        )
