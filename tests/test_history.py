"""Tests for daily snapshot tables: backfills, as-of reads, retention, layout changes and SCD2."""

from __future__ import annotations

from datetime import date

import pytest

from tableferry import Layout, LoadError, Policy, load
from tableferry.concurrency import map_concurrently
from tableferry.operators.backfill import backfill
from tableferry.operators.history import (
    change_layout,
    expire_partitions,
    compare_extract_volumes,
    build_scd2_history,
    snapshot_as_of,
)
from tableferry.operators.quarantine import REASON, load_or_quarantine
from tests.support import (
    collect_row_counts,
    make_row_counts,
    list_data_files,
    count_files_per_dir,
    get_table_path,
    make_df,
    with_both_catalogs,
    get_ledger_entries,
    list_catalog_partitions,
    make_march_run,
)

ROWS = [(1, 1, "Oslo"), (1, 2, "a:b"), (2, 1, "Oslo"), (4, 1, None)]


def day(day_num: int | None) -> date | None:
    return day_num and date(2024, 3, day_num)


def make_snapshots_df(spark, rows=ROWS, value_ddl="city string"):
    return make_df(
        spark,
        f"taken date, id int, {value_ddl}",
        *((day(n), *rest) for n, *rest in rows),
    )


def make_history_target(warehouse, *partition_columns):
    layout = Layout.by_load_date("day", *partition_columns)
    return warehouse.target(
        "crm.people", "ods.people", layout, Policy(keep_history=True)
    )


def make_expected_rows(rows=ROWS):
    return make_row_counts(
        *((day(day_num).isoformat(), *rest) for day_num, *rest in rows)
    )


def test_backfill_loads_date_with_only_non_load_ledger_entries(spark, warehouse):
    target = make_history_target(warehouse)
    backfill(target, make_snapshots_df(spark, ROWS[:2]), "taken", "first")
    target = change_layout(
        target, Layout.by_load_date("day", "city"), make_march_run(2)
    )

    assert backfill(target, make_snapshots_df(spark), "taken", "second") == [
        day(2),
        day(4),
    ]
    assert (
        collect_row_counts(target.read(), "day", "id", "city") == make_expected_rows()
    )


def test_backfill_requires_target_with_history(spark, warehouse):
    target = warehouse.target("crm.people", "ods.people", Layout.by_load_date("day"))

    with pytest.raises(LoadError, match="keeps no history"):
        backfill(target, make_snapshots_df(spark), "taken", "first")


@with_both_catalogs
def test_concurrent_daily_reloads_do_not_duplicate_rows(spark, warehouse):
    target = make_history_target(warehouse)
    backfill(target, make_snapshots_df(spark), "taken", "all")

    def reload_day(day_num):
        extract_df = make_snapshots_df(
            spark, [row for row in ROWS if row[0] == day_num]
        )
        load(target, extract_df.drop("taken"), make_march_run(day_num))

    map_concurrently(spark, reload_day, [4, 2, 1], workers=3)

    assert (
        collect_row_counts(target.read(), "day", "id", "city") == make_expected_rows()
    )
    daily_entries = [
        ("day='2024-03-01'", 2),
        ("day='2024-03-02'", 1),
        ("day='2024-03-04'", 1),
    ]
    assert get_ledger_entries(target) == make_row_counts(*daily_entries, *daily_entries)


def test_snapshot_as_of_reads_latest_snapshot_on_or_before_date(spark, warehouse):
    target = make_history_target(warehouse)
    backfill(target, make_snapshots_df(spark), "taken", "all", days_per_write=2)

    as_of_df = snapshot_as_of(target.table, "day", day(3))

    assert collect_row_counts(as_of_df, "day", "id", "city") == make_expected_rows(
        ROWS[2:3]
    )
    assert [path.split("/")[-2] for path in as_of_df.inputFiles()] == ["day=2024-03-02"]
    assert snapshot_as_of(target.table, "day", day(1)).count() == 2
    assert snapshot_as_of(target.table, "day", date(2024, 2, 29)).isEmpty()


@with_both_catalogs
def test_retention_counts_calendar_days_and_includes_today(spark, warehouse):
    target = make_history_target(warehouse, "city")
    backfill(target, make_snapshots_df(spark), "taken", "all")
    retained_files = {
        path for path in list_data_files(target.table) if "2024-03-01" not in path
    }

    expire_partitions(target.table, "day", today=day(4), keep_days=3)

    assert list_data_files(target.table) == retained_files
    assert not (get_table_path(target.table) / "day=2024-03-01").exists()
    assert list_catalog_partitions(target.table) == set(
        count_files_per_dir(target.table)
    )
    with pytest.raises(ValueError, match="at least 1"):
        expire_partitions(target.table, "day", today=day(4), keep_days=0)


@with_both_catalogs
def test_change_layout_preserves_history_and_rewrites_all_files(spark, warehouse):
    target = make_history_target(warehouse)
    backfill(target, make_snapshots_df(spark), "taken", "all")
    files_before = list_data_files(target.table)

    target = change_layout(
        target, Layout.by_load_date("day", "city"), run := make_march_run(5)
    )

    assert target.table.describe().partition_columns == ("day", "city")
    assert (
        collect_row_counts(target.read(), "day", "id", "city") == make_expected_rows()
    )
    assert not files_before & list_data_files(target.table)
    assert (
        len(get_ledger_entries(target, run))
        == len(list_catalog_partitions(target.table))
        == 4
    )


def test_quarantine_preserves_original_rejected_values_per_load_date(spark, warehouse):
    target = make_history_target(warehouse, "city")
    quarantine = target.table.companion("quarantine")
    source_df = make_df(
        spark, "id int, city string", (1, "null"), (2, None), (3, ""), (4, "o'br")
    )

    load_or_quarantine(target, source_df, quarantine, make_march_run(1))
    load_or_quarantine(
        target, source_df.filter("id = 1"), quarantine, make_march_run(2)
    )

    assert collect_row_counts(
        quarantine.read(), "id", "city", REASON
    ) == make_row_counts(
        (2, None, "null_value"), (3, "", "empty_value"), (4, "o'br", "quote")
    )
    assert get_ledger_entries(target) == make_row_counts(
        *((f"day='{day(n)}', city='null'", 1) for n in (1, 2))
    )


def test_scd2_closes_version_on_update_or_delete_but_not_on_missing_snapshot(spark):
    unchanged = [(day_num, 1, None) for day_num in (1, 2, 4, 5)]
    reverted = [(1, 2, "a"), (2, 2, ""), (4, 2, "a"), (5, 2, "a")]
    deleted = [(1, 3, "a"), (4, 3, "a")]

    versions_df = build_scd2_history(
        make_snapshots_df(spark, unchanged + reverted + deleted),
        ["id"],
        "taken",
        ["city"],
    )

    expected = [(1, 1, None, None), (2, 1, 2, "a"), (2, 2, 4, ""), (2, 4, None, "a")]
    expected += [(3, 1, 2, "a"), (3, 4, 5, "a")]
    assert collect_row_counts(versions_df) == make_row_counts(
        *((key, day(start), day(end), city) for key, start, end, city in expected)
    )


def test_scd2_treats_nan_values_as_equal(spark):
    extracts_df = make_snapshots_df(
        spark, [(1, 1, float("nan")), (2, 1, float("nan"))], "quota double"
    )

    assert build_scd2_history(extracts_df, ["id"], "taken", ["quota"]).count() == 1


def test_extract_is_flagged_when_row_count_drops_by_more_than_half(spark):
    keys_by_day = {1: range(6), 2: range(5, 8), 9: range(1)}
    extracts_df = make_snapshots_df(
        spark,
        [(day_num, key, "") for day_num in keys_by_day for key in keys_by_day[day_num]],
    )

    assert collect_row_counts(
        compare_extract_volumes(extracts_df, ["id"], "taken")
    ) == make_row_counts(
        (day(1), 6, None, None, None, False),
        (day(2), 3, day(1), 2, 5, False),
        (day(9), 1, day(2), 1, 3, True),
    )
