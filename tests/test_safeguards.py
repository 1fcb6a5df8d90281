"""Tests for the stored state after validated loads, rollbacks, erasure and sharded loads."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tableferry import Action, Layout, LoadError, Policy, load
from tableferry.catalog.ledger import ENTRY_COLUMNS
from tableferry.operators.erasure import erase_subjects
from tableferry.operators.publish import publish_if_complete, rollback_load
from tableferry.operators.shards import load_shards
from tests.support import (
    collect_row_counts,
    make_row_counts,
    list_data_files,
    make_failing_df,
    count_files_per_dir,
    list_sibling_dirs,
    make_df,
    with_both_catalogs,
    write_uncommitted_rows,
    get_ledger_entries,
    list_catalog_partitions,
    make_march_run,
)

WITH_ROLLBACK = Policy(keep_previous=True)


def make_people_df(spark, *rows):
    return make_df(spark, "id int, city string", *rows)


def make_target(warehouse, policy=Policy(), layout=Layout.by("city")):
    return warehouse.target("crm.people", "ods.people", layout, policy)


def test_incomplete_snapshot_is_quarantined_and_not_used_as_baseline(spark, warehouse):
    target = make_target(warehouse)
    quarantine = warehouse.table("held.people")

    published = [
        publish_if_complete(
            target,
            make_people_df(spark, *[(day, "")] * size),
            quarantine,
            make_march_run(day),
        )
        for day, size in enumerate([6, 2, 1, 3], start=1)
    ]

    assert published == [True, False, False, True]
    assert collect_row_counts(target.read()) == {(4, None): 3}
    assert collect_row_counts(quarantine.read()) == {
        (2, "", "2024-03-02"): 2,
        (3, "", "2024-03-03"): 1,
    }
    assert sorted(n_rows for _, n_rows in get_ledger_entries(target)) == [3, 6]
    assert not list_sibling_dirs(target.table)


def test_check_receives_staged_rows_while_readers_see_previous_version(
    spark, warehouse
):
    target, observed = make_target(warehouse), []
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))

    def check(staged_df):
        observed.extend(
            [collect_row_counts(staged_df), collect_row_counts(target.read())]
        )

    load(target, make_people_df(spark, (2, "")), make_march_run(2), check)

    assert observed == [make_row_counts((2, None)), make_row_counts((1, "Oslo"))]
    with pytest.raises(LoadError, match="cannot be checked"):
        load(
            make_target(warehouse, Policy(in_place=True)),
            make_people_df(spark),
            make_march_run(3),
            check,
        )


@with_both_catalogs
@pytest.mark.parametrize("columns", ["id int, city string", "age int, city string"])
def test_rollback_restores_original_files_and_partitions(spark, warehouse, columns):
    target = make_target(warehouse, WITH_ROLLBACK)
    load(target, make_people_df(spark, (0, "Bern")), make_march_run(1))
    load(target, make_people_df(spark, (1, "Oslo"), (2, "a:b")), make_march_run(2))
    state_before = (
        collect_row_counts(target.read()),
        list_data_files(target.table),
        list_catalog_partitions(target.table),
    )
    load(target, make_df(spark, columns, (3, "Rome")), bad_run := make_march_run(3))
    entries_before_rollback = get_ledger_entries(target)

    for _ in range(2):
        rollback_load(target, bad_run)

    assert (
        collect_row_counts(target.read()),
        list_data_files(target.table),
        list_catalog_partitions(target.table),
    ) == state_before
    assert target.read().columns == ["id", "city"]
    assert get_ledger_entries(target) == entries_before_rollback + make_row_counts(
        ("city='Oslo'", 1), ("city='a:b'", 1)
    )
    assert target.table.describe().managed
    assert not list_sibling_dirs(target.table)


def test_only_latest_load_that_replaced_table_can_be_rolled_back(spark, warehouse):
    target = make_target(warehouse, WITH_ROLLBACK)
    runs = [make_march_run(day) for day in (1, 2, 3)]

    for latest_run, ineligible_run in zip(runs, [runs[0], runs[0], runs[1]]):
        load(target, make_people_df(spark, (1, "Oslo")), latest_run)
        with pytest.raises(LoadError, match="does not have the table"):
            rollback_load(target, ineligible_run)


def test_erasure_rewrites_only_affected_partitions_and_removes_backups(
    spark, warehouse
):
    target = make_target(warehouse, WITH_ROLLBACK)
    df = make_people_df(
        spark, (1, "gone"), (1, "shrunk"), (2, "shrunk"), (None, "calm"), (3, "calm")
    )
    for day in (1, 2):
        load(target, df, make_march_run(day))
    files_before = list_data_files(target.table)
    subjects_df = make_df(spark, "id int", (1,), (1,), (None,))

    erase_subjects(target, subjects_df, first_run := make_march_run(3))
    files_after = list_data_files(target.table)
    erase_subjects(target, subjects_df, second_run := make_march_run(3))

    assert collect_row_counts(target.read()) == make_row_counts(
        (2, "shrunk"), (None, "calm"), (3, "calm")
    )
    assert [name.partition("/")[0] for name in files_before & files_after] == [
        "city=calm"
    ]
    assert list_catalog_partitions(target.table) == set(
        count_files_per_dir(target.table)
    )
    assert get_ledger_entries(target, first_run) == make_row_counts(
        ("city='shrunk'", 1)
    )
    assert (list_data_files(target.table), get_ledger_entries(target, second_run)) == (
        files_after,
        make_row_counts(),
    )
    assert not list_sibling_dirs(target.table)


def test_erasure_of_unpartitioned_table_fails_on_leftover_temporary_dir(
    spark, warehouse
):
    target = make_target(warehouse, layout=Layout())
    load(target, make_people_df(spark, (1, "Oslo"), (2, "Rome")), make_march_run(1))

    erase_subjects(target, make_df(spark, "city string", ("Oslo",)), make_march_run(2))
    assert collect_row_counts(target.read()) == make_row_counts((2, "Rome"))

    write_uncommitted_rows(target.table, make_people_df(spark, (2, "Rome")))
    with pytest.raises(LoadError, match="_temporary"):
        erase_subjects(target, make_df(spark, "id int", (2,)), make_march_run(3))


def test_shards_load_atomically_into_one_target(spark, warehouse):
    target = make_target(warehouse)
    east_df = make_people_df(spark, (1, "Oslo"), (2, "Rome"))
    west_df = make_df(
        spark, "age int, city string, id long", (40, "Oslo", 2**40), (None, "Oslo", 1)
    )

    assert (
        load_shards(target, {"west": west_df, "east": east_df}, make_march_run(1))
        is Action.CREATE
    )
    with pytest.raises(PySparkException):
        load_shards(
            target,
            {"east": east_df, "west": make_failing_df(west_df)},
            make_march_run(2),
        )

    assert collect_row_counts(
        target.read(), "msl_dbase", "id", "age"
    ) == make_row_counts(
        ("east", 1, None), ("east", 2, None), ("west", 2**40, 40), ("west", 1, None)
    )
    assert collect_row_counts(
        target.entries(), *ENTRY_COLUMNS, "n_rows"
    ) == make_row_counts(
        ("east.people", "ods.people", "city='Oslo'", 1),
        ("east.people", "ods.people", "city='Rome'", 1),
        ("west.people", "ods.people", "city='Oslo'", 2),
    )
