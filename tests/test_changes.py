"""Test incremental appends, upserts, change log merges and snapshot comparisons."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from tableferry import Layout, LayoutError, Policy, load
from tableferry.functions.partitions import DEFAULT_PARTITION
from tableferry.operators.compare import diff_snapshots, reconcile
from tableferry.operators.incremental import (
    append_new_rows,
    refresh_partitions,
    reload_differences,
    upsert_modified,
)
from tableferry.operators.merge import ChangeLogSpec, merge_log
from tests.support import (
    collect_row_counts,
    make_row_counts,
    list_data_files,
    count_files_per_dir,
    make_df,
    with_both_catalogs,
    get_ledger_entries,
    list_catalog_partitions,
    make_march_run,
)

SCHEMA = "id int, version int, city string"
CHANGE_LOG = ChangeLogSpec(key=("id",))
LAYOUTS = {
    "whole": Layout(),
    "partitioned": Layout.by("city"),
    "bucketed": Layout.by_key_bucket(["id"], 4),
}


def make_people_df(spark, *rows):
    return make_df(spark, SCHEMA, *rows)


def make_changes_df(spark, *rows):
    return make_df(spark, f"change_id int, change_type string, {SCHEMA}", *rows)


@pytest.fixture
def target(warehouse):
    return warehouse.target("crm.people", "ods.people", Layout.by("city"))


def get_preserved_dirs(target, files_before) -> set[str]:
    return {
        name.partition("/")[0] for name in files_before & list_data_files(target.table)
    }


def test_append_loads_rows_at_the_watermark_exactly_once(spark, target):
    initial_rows = [(1, 10, "Oslo"), (2, 20, "Rome")]
    new_rows = [(3, 20, "Rome"), (4, 21, "Oslo"), (5, 21, None)]
    append_new_rows(
        target,
        make_people_df(spark, *initial_rows),
        ["id"],
        "version",
        make_march_run(1),
    )
    files_before = list_data_files(target.table)

    for run in (second_run := make_march_run(2), third_run := make_march_run(3)):
        append_new_rows(
            target,
            make_people_df(spark, *initial_rows, *new_rows),
            ["id"],
            "version",
            run,
        )

    assert collect_row_counts(target.read(), "id", "run_no") == make_row_counts(
        (1, 1), (2, 1), (3, 2), (4, 2), (5, 2)
    )
    assert files_before < list_data_files(target.table)
    assert get_ledger_entries(target, second_run) == make_row_counts(
        ("city='Rome'", 1), ("city='Oslo'", 1), (f"city='{DEFAULT_PARTITION}'", 1)
    )
    assert not get_ledger_entries(target, third_run)


def test_append_skips_rows_loaded_by_another_session(spark, target):
    rows = [(1, 10, "Oslo"), (2, 10, "Oslo"), (3, 10, "Oslo")]

    for n_rows, session in enumerate([spark, spark.newSession(), spark], start=1):
        session_target = replace(target, table=replace(target.table, spark=session))
        append_new_rows(
            session_target,
            make_people_df(session, *rows[:n_rows]),
            ["id"],
            "version",
            make_march_run(1),
        )

    assert collect_row_counts(target.read(), "id", "run_no") == make_row_counts(
        (1, 1), (2, 2), (3, 3)
    )


def test_append_handles_empty_initial_source_and_dst_overlap(spark, warehouse):
    # DST ends between these instants in the session time zone, so `later` has an earlier local time.
    earlier = datetime(2024, 11, 3, 8, 45, tzinfo=UTC)
    later = datetime(2024, 11, 3, 9, tzinfo=UTC)
    rows = [(1, earlier), (2, later)]
    target = warehouse.target("crm.visits", "ods.visits")

    for n_rows in (0, 1, 2):
        source = make_df(spark, "id int, seen timestamp", *rows[:n_rows])
        append_new_rows(target, source, ["id"], "seen", make_march_run(1))

    assert collect_row_counts(target.read(), "id", "run_no") == make_row_counts(
        (1, 2), (2, 3)
    )


@pytest.mark.parametrize("in_place", [False, True], ids=["swapped", "in_place"])
def test_append_catches_up_after_a_reload_from_an_older_snapshot(
    spark, target, in_place
):
    source = make_people_df(spark, (1, 10, "Oslo"), (2, 20, "Rome"), (3, 30, "Rome"))
    append_new_rows(target, source, ["id"], "version", make_march_run(1))
    load(
        replace(target, policy=Policy(in_place=in_place)),
        source.filter("id = 1"),
        make_march_run(2),
    )

    append_new_rows(target, source, ["id"], "version", make_march_run(3))

    assert collect_row_counts(
        target.read(), "id", "version", "city"
    ) == collect_row_counts(source)


def test_refresh_overwrites_only_partitions_with_new_rows(spark, target):
    old = [(1, 1, "Oslo"), (2, 1, "Rome"), (3, 1, None)]
    new = [(4, 2, "Rome"), (5, 2, "")]
    load(target, make_people_df(spark, *old), make_march_run(1))
    files_before = list_data_files(target.table)

    refresh_partitions(
        target,
        make_people_df(spark, *old, *new),
        make_people_df(spark, *new),
        run := make_march_run(2),
    )

    assert collect_row_counts(target.read(), "id") == make_row_counts(
        (1,), (2,), (3,), (4,), (5,)
    )
    assert get_preserved_dirs(target, files_before) == {"city=Oslo"}
    assert get_ledger_entries(target, run) == make_row_counts(
        ("city='Rome'", 2), (f"city='{DEFAULT_PARTITION}'", 2)
    )


def test_partial_reload_rewrites_only_partitions_that_differ(spark, target):
    unchanged_rows = [(1, 1, "Oslo"), (1, 1, "Oslo"), (2, None, "")]
    load(
        target,
        make_people_df(spark, *unchanged_rows, (3, 1, "Rome"), (4, 1, "Bern")),
        make_march_run(1),
    )
    files_before = list_data_files(target.table)
    snapshot = make_people_df(spark, *unchanged_rows, (3, 1, "Rome"), (3, 1, "Rome"))

    reload_differences(target, snapshot, run := make_march_run(2))

    assert get_preserved_dirs(target, files_before) == {
        "city=Oslo",
        f"city={DEFAULT_PARTITION}",
    }
    assert "city=Bern" not in list_catalog_partitions(target.table)
    assert get_ledger_entries(target, run) == make_row_counts(("city='Rome'", 2))


def test_partial_reload_requires_partitioned_target(spark, warehouse):
    with pytest.raises(LayoutError, match="reload it instead"):
        reload_differences(
            warehouse.target("a.b", "c.d"), make_people_df(spark), make_march_run(1)
        )


def test_upsert_includes_rows_at_or_above_watermark_or_with_null_version(spark, target):
    load(
        target,
        make_people_df(spark, (1, 5, "Oslo"), (2, 9, "Rome"), (3, 1, "Bern")),
        make_march_run(1),
    )
    files_before = list_data_files(target.table)
    source = make_people_df(spark, (1, 8, "unseen"), (2, 9, "Graz"), (4, None, "Bern"))

    upsert_modified(target, source, ["id"], "version", make_march_run(2))

    assert collect_row_counts(target.read(), "id", "city") == make_row_counts(
        (1, "Oslo"), (2, "Graz"), (3, "Bern"), (4, "Bern")
    )
    assert get_preserved_dirs(target, files_before) == {"city=Oslo"}


@with_both_catalogs
def test_merge_rewrites_only_partitions_with_net_changes(spark, target):
    initial_rows = [
        (1, 1, "same"),
        (2, 1, "left"),
        (3, 1, "shrunk"),
        (4, 1, "shrunk"),
        (5, 1, "calm"),
    ]
    load(
        target,
        make_people_df(spark, *initial_rows, (6, 1, "edited"), (7, None, None)),
        make_march_run(1),
    )
    files_before = list_data_files(target.table)
    change_log = make_changes_df(
        spark,
        (1, "update", 1, 2, "elsewhere"),
        (2, "update", 1, 1, "same"),
        (3, "update", 2, None, "a:b"),
        (4, "delete", 3, None, None),
        (5, "delete", 9, None, None),
        (6, "DELETE", 5, None, None),
        (7, "update", 6, None, "edited"),
        (8, "insert", 7, None, ""),
    )

    merge_log(target, change_log, CHANGE_LOG, first_run := make_march_run(2))
    files_after = list_data_files(target.table)
    merge_log(target, change_log, CHANGE_LOG, rerun := make_march_run(2))

    changed_rows = [(2, None, "a:b"), (6, None, "edited")]
    assert collect_row_counts(target.read()) == make_row_counts(
        initial_rows[0], *initial_rows[3:], (7, None, None), *changed_rows
    )
    assert get_preserved_dirs(target, files_before) == {
        "city=same",
        "city=calm",
        f"city={DEFAULT_PARTITION}",
    }
    assert list_catalog_partitions(target.table) == set(
        count_files_per_dir(target.table)
    )
    assert get_ledger_entries(target, first_run) == make_row_counts(
        ("city='a:b'", 1), ("city='shrunk'", 1), ("city='edited'", 1)
    )
    assert (list_data_files(target.table), get_ledger_entries(target, rerun)) == (
        files_after,
        make_row_counts(),
    )


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_merge_matches_sequential_log_replay(spark, warehouse, layout):
    rng = random.Random(7)

    def make_row(key):
        return key, rng.choice([None, 1, 2]), rng.choice([None, "Oslo", "oslo", "a/b"])

    rows_by_key = {key: make_row(key) for key in range(30)}
    target = warehouse.target("crm.people", "ods.people", layout)
    load(target, make_people_df(spark, *rows_by_key.values()), make_march_run(1))
    change_log = []
    for change_id in range(150):
        key = 0 if change_id % 3 == 0 else rng.randrange(50)
        change_type = rng.choice(["insert", "update", "delete", "noise"])
        values = make_row(key)
        change_log += [(change_id, change_type, *values)] * rng.choice([1, 1, 2])
        if change_type == "delete":
            rows_by_key.pop(key, None)
        elif change_type != "noise":
            rows_by_key[key] = values
    rng.shuffle(change_log)

    merge_log(
        target, make_changes_df(spark, *change_log), CHANGE_LOG, make_march_run(2)
    )

    assert collect_row_counts(
        target.read(), "id", "version", "city"
    ) == make_row_counts(*rows_by_key.values())


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_later_merge_ignores_stale_changes_until_a_full_load(spark, warehouse, layout):
    target = warehouse.target("crm.people", "ods.people", layout)
    snapshot = make_people_df(spark, (1, 1, "Oslo"), (2, 1, "Oslo"))
    stale_changes = make_changes_df(
        spark, (5, "update", 1, 5, "late"), (6, "delete", 2, None, None)
    )
    load(target, snapshot, make_march_run(1))
    newer_changes = make_changes_df(
        spark, (9, "delete", 1, None, None), (8, "update", 2, 8, "Rome")
    )
    merge_log(target, newer_changes, CHANGE_LOG, make_march_run(2))

    merge_log(target, stale_changes, CHANGE_LOG, make_march_run(3))
    assert collect_row_counts(target.read(), "id", "city") == make_row_counts(
        (2, "Rome")
    )

    load(target, snapshot, make_march_run(4))
    merge_log(target, stale_changes, CHANGE_LOG, make_march_run(4))
    assert collect_row_counts(target.read(), "id", "city") == make_row_counts(
        (1, "late")
    )


def test_diff_distinguishes_null_from_empty_and_is_case_sensitive(spark):
    old_df = make_people_df(
        spark, (1, None, None), (2, 1, None), (3, 1, "oslo"), (4, None, None)
    )
    new_df = make_people_df(
        spark, (1, None, None), (2, 1, ""), (3, 2, "Oslo"), (5, None, None)
    )

    assert collect_row_counts(
        diff_snapshots(old_df, new_df, ["id"])
    ) == make_row_counts(
        (2, "update", "city"),
        (3, "update", "version,city"),
        (4, "delete", None),
        (5, "insert", None),
    )


def test_reconcile_counts_duplicate_rows(spark):
    source_df = make_people_df(
        spark, (1, 1, "Oslo"), (1, 1, "Oslo"), (2, None, ""), (3, 1, "Rome")
    )
    target_df = make_people_df(
        spark, (1, 1, "Oslo"), (2, None, None), (3, 2, "Rome"), (4, 1, "Bern")
    )

    assert collect_row_counts(
        reconcile(source_df, target_df.select("city", "id", "version"), ["city"])
    ) == make_row_counts(
        ("Oslo", 2, 1, 1, 0, False),
        (DEFAULT_PARTITION, 1, 1, 0, 0, True),
        ("Rome", 1, 1, 1, 1, False),
        ("Bern", 0, 1, 0, 1, False),
    )
