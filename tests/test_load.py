"""Tests for snapshot loads, checking the resulting rows, files, catalog and ledger entries."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tableferry import Action, Layout, LayoutError, LoadError, Policy, SchemaError, load
from tableferry.functions.partitions import DEFAULT_PARTITION
from tests.support import (
    EDGE_CASE_VALUES,
    collect_row_counts,
    make_row_counts,
    list_data_files,
    make_failing_df,
    count_files_per_dir,
    get_table_path,
    list_sibling_dirs,
    make_df,
    with_both_catalogs,
    with_hive_catalog,
    get_ledger_entries,
    list_catalog_partitions,
    make_march_run,
    settings,
    list_database_tables,
)

BY_CITY = Layout.by("city")
BY_DAY = Layout.by_load_date("day")
BY_DAY_AND_CITY = Layout.by_load_date("day", "city")
WITH_HISTORY = Policy(keep_history=True)


def make_people_df(spark, *rows):
    return make_df(spark, "id int, city string", *rows)


def make_target(warehouse, layout=Layout(), policy=Policy()):
    return warehouse.target("crm.people", "ods.people", layout, policy)


@with_both_catalogs
def test_first_load_creates_a_managed_snappy_table(spark, warehouse):
    target = make_target(warehouse)

    with settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        action = load(
            target,
            make_people_df(spark, (1, ""), (1, ""), (2, None)),
            make_march_run(1),
        )

    assert action is Action.CREATE
    assert collect_row_counts(target.read()) == make_row_counts(
        (1, ""), (1, ""), (2, None)
    )
    assert target.table.describe().managed
    for path in list_data_files(target.table):
        footer = pq.read_metadata(get_table_path(target.table) / path)
        assert footer.row_group(0).column(0).compression == "SNAPPY"
    assert collect_row_counts(
        warehouse.ledger.read(), "mysqltable", "hivetable", "hivepartition", "n_rows"
    ) == (make_row_counts(("crm.people", "ods.people", "null", 3)))


@with_both_catalogs
def test_edge_case_partition_values_are_preserved_across_reloads(spark, warehouse):
    target = make_target(warehouse, BY_CITY)

    for day in (1, 2, 3):
        rows = [(day, value) for value in EDGE_CASE_VALUES]
        run = make_march_run(day)
        load(target, make_people_df(spark, *rows), run)

        assert collect_row_counts(target.read()) == make_row_counts(*rows)
        assert list_catalog_partitions(target.table) == set(
            count_files_per_dir(target.table)
        )
        assert get_ledger_entries(target, run) == make_row_counts(
            *((f"city='{v}'", 1) for v in EDGE_CASE_VALUES)
        )
    assert list_database_tables(target.table) == {"people"}


@with_both_catalogs
def test_null_and_empty_values_share_the_default_partition(spark, warehouse):
    target = make_target(warehouse, BY_DAY_AND_CITY)

    load(target, make_people_df(spark, (1, None), (2, "")), make_march_run(1))

    assert collect_row_counts(target.read()) == make_row_counts(
        (1, "2024-03-01", None), (2, "2024-03-01", None)
    )
    assert count_files_per_dir(target.table) == {
        f"day=2024-03-01/city={DEFAULT_PARTITION}": 1
    }
    assert get_ledger_entries(target) == make_row_counts(
        (f"day='2024-03-01', city='{DEFAULT_PARTITION}'", 2)
    )


def test_literal_default_partition_name_is_read_back_as_null(spark, warehouse):
    target = make_target(warehouse, BY_CITY, Policy(max_files=None))

    load(
        target,
        make_people_df(spark, (1, None), (2, "A"), (3, DEFAULT_PARTITION)),
        make_march_run(1),
    )

    assert collect_row_counts(target.read()) == make_row_counts(
        (1, None), (2, "A"), (3, None)
    )


@with_both_catalogs
def test_load_preserves_data_and_partition_column_types(spark, warehouse):
    # This time falls in the session time zone's DST gap, so it must not be converted via that zone.
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    source_df = make_df(
        spark,
        "seen timestamp_ntz, price decimal(12,2), tags array<string>, since date, grade int",
        (dst_gap_timestamp, Decimal("-0.01"), ["a", None], date(1970, 1, 1), -3),
        (None, None, None, None, None),
    )
    target = make_target(warehouse, Layout.by("since", "grade"))

    for day in (1, 2):
        load(target, source_df, make_march_run(day))

    assert target.read().dtypes == source_df.dtypes
    assert (
        target.read().orderBy("grade").collect() == source_df.orderBy("grade").collect()
    )


def test_column_names_allow_reserved_words_and_special_characters(spark, warehouse):
    source_df = make_df(
        spark, "`order` int, `a.b` string, `x {y}` string", (1, "p", "q")
    )
    target = make_target(warehouse, Layout.by("x {y}"))

    for day in (1, 2):
        load(target, source_df, make_march_run(day))

    assert target.read().collect() == source_df.collect()


def test_load_date_replaces_source_column_with_same_name(spark, warehouse):
    target = make_target(warehouse, BY_DAY)

    load(
        target, make_df(spark, "day int, id int", (None, 1), (9, 2)), make_march_run(1)
    )

    assert collect_row_counts(target.read()) == make_row_counts(
        (1, "2024-03-01"), (2, "2024-03-01")
    )


@with_both_catalogs
@pytest.mark.parametrize("in_place", [False, True], ids=["swapped", "in_place"])
def test_reload_fully_overwrites_previous_snapshot(spark, warehouse, in_place):
    target = make_target(warehouse, BY_DAY_AND_CITY, Policy(in_place=in_place))
    load(target, make_people_df(spark, (1, "Oslo"), (2, "Rome")), make_march_run(1))

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        action = load(target, make_people_df(spark, (1, "Rome")), make_march_run(2))

    assert action is Action.RELOAD
    assert collect_row_counts(target.read()) == make_row_counts(
        (1, "2024-03-02", "Rome")
    )
    assert list_catalog_partitions(target.table) == {"day=2024-03-02/city=Rome"}
    assert count_files_per_dir(target.table) == {"day=2024-03-02/city=Rome": 1}


@pytest.mark.parametrize(
    "layout", [Layout(), BY_CITY, BY_DAY], ids=["none", "column", "date"]
)
def test_empty_snapshot_truncates_table(spark, warehouse, layout):
    target = make_target(warehouse, layout)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))

    load(target, make_people_df(spark), run := make_march_run(2))

    assert target.read().isEmpty()
    assert get_ledger_entries(target, run) == (
        make_row_counts() if layout.partition_columns else make_row_counts(("null", 0))
    )


def test_missing_and_reordered_columns_reload_without_schema_change(spark, warehouse):
    target = make_target(warehouse)
    load(
        target, make_df(spark, "a int, b string, c int", (1, "x", 2)), make_march_run(1)
    )

    action = load(target, make_df(spark, "c int, a int", (30, 10)), make_march_run(2))

    assert action is Action.RELOAD
    assert target.read().columns == ["a", "b", "c"]
    assert collect_row_counts(target.read()) == make_row_counts((10, None, 30))


@with_both_catalogs
def test_new_column_rebuilds_a_table_and_keeps_its_properties(spark, warehouse):
    target = make_target(warehouse, BY_CITY)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))
    target.table.set_properties({"steward": "sales", "comment": "it's all of them"})

    action = load(
        target, make_df(spark, "city string, age int", ("Rome", 40)), make_march_run(2)
    )

    assert action is Action.EVOLVE
    assert collect_row_counts(target.read()) == make_row_counts((40, "Rome"))
    assert (
        set(count_files_per_dir(target.table))
        == list_catalog_partitions(target.table)
        == {"city=Rome"}
    )
    properties = target.table.describe().properties
    assert (properties["steward"], properties["comment"]) == (
        "sales",
        "it's all of them",
    )


def test_new_layout_rebuilds_a_table_without_history(spark, warehouse):
    load(
        make_target(warehouse, BY_DAY),
        make_people_df(spark, (1, "Oslo")),
        make_march_run(1),
    )
    target = make_target(warehouse, BY_CITY)

    assert (
        load(target, make_people_df(spark, (2, "Rome")), make_march_run(2))
        is Action.EVOLVE
    )
    assert count_files_per_dir(target.table) == {"city=Rome": 1}


@with_both_catalogs
def test_reloading_a_date_drops_stale_partitions_and_preserves_other_dates(
    spark, warehouse
):
    target = make_target(warehouse, BY_DAY_AND_CITY, WITH_HISTORY)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))
    first_day_files = list_data_files(target.table)
    load(
        target,
        make_people_df(spark, (2, "Oslo"), (3, "a:b"), (4, None)),
        make_march_run(2),
    )

    load(target, make_people_df(spark, (5, "Oslo")), make_march_run(2))

    assert collect_row_counts(target.read(), "id") == make_row_counts((1,), (5,))
    assert first_day_files < list_data_files(target.table)
    expected_partitions = {"day=2024-03-01/city=Oslo", "day=2024-03-02/city=Oslo"}
    assert (
        set(count_files_per_dir(target.table))
        == list_catalog_partitions(target.table)
        == expected_partitions
    )


@pytest.mark.parametrize("layout", [BY_DAY, BY_DAY_AND_CITY], ids=["date", "both"])
def test_empty_snapshot_clears_only_its_load_date(spark, warehouse, layout):
    target = make_target(warehouse, layout, WITH_HISTORY)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))
    first_day_files = list_data_files(target.table)
    first_day_partitions = list_catalog_partitions(target.table)
    load(target, make_people_df(spark, (2, "Oslo")), make_march_run(2))

    load(target, make_people_df(spark), make_march_run(2))

    assert (list_data_files(target.table), list_catalog_partitions(target.table)) == (
        first_day_files,
        first_day_partitions,
    )


@with_both_catalogs
def test_history_table_adds_columns_without_rewriting_earlier_partitions(
    spark, warehouse
):
    target = make_target(warehouse, BY_DAY, WITH_HISTORY)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))
    first_day_files = list_data_files(target.table)

    action = load(target, make_df(spark, "age int, id int", (40, 2)), make_march_run(2))

    assert action is Action.ADD_COLUMNS
    assert collect_row_counts(target.read(), "id", "city", "age") == make_row_counts(
        (1, "Oslo", None), (2, None, 40)
    )
    assert first_day_files < list_data_files(target.table)


@with_both_catalogs
def test_history_table_widens_types_across_all_partitions(spark, warehouse):
    target = make_target(warehouse, BY_DAY, WITH_HISTORY)
    narrow_row = (2**31 - 1, Decimal("99.99"))
    wide_row = (2**40, Decimal("0.0001"))
    load(
        target,
        make_df(spark, "id int, price decimal(4,2)", narrow_row),
        make_march_run(1),
    )

    action = load(
        target,
        make_df(spark, "id bigint, price decimal(5,4)", wide_row),
        make_march_run(2),
    )

    assert action is Action.WIDEN
    assert target.read().dtypes == [
        ("id", "bigint"),
        ("price", "decimal(6,4)"),
        ("day", "string"),
    ]
    assert collect_row_counts(target.read(), "id", "price") == make_row_counts(
        narrow_row, wide_row
    )


def test_lossy_type_change_fails_without_modifying_table(spark, warehouse):
    target = make_target(warehouse, BY_DAY, WITH_HISTORY)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))
    state_before = (
        target.table.describe(),
        list_data_files(target.table),
        get_ledger_entries(target),
    )

    with pytest.raises(SchemaError, match="id changed from int to string"):
        load(target, make_df(spark, "id string, age int", ("x", 1)), make_march_run(2))

    assert (
        target.table.describe(),
        list_data_files(target.table),
        get_ledger_entries(target),
    ) == state_before


def test_history_table_rejects_load_without_keep_history_policy(spark, warehouse):
    load(
        make_target(warehouse, BY_DAY, WITH_HISTORY),
        make_people_df(spark, (1, "Oslo")),
        make_march_run(1),
    )
    target = make_target(warehouse, BY_DAY)

    with pytest.raises(LoadError, match="holds a history"):
        load(target, make_people_df(spark, (2, "Rome")), make_march_run(2))

    assert collect_row_counts(target.read()) == make_row_counts(
        (1, "Oslo", "2024-03-01")
    )


def test_history_table_rejects_load_with_different_layout(spark, warehouse):
    load(
        make_target(warehouse, BY_DAY, WITH_HISTORY),
        make_people_df(spark, (1, "Oslo")),
        make_march_run(1),
    )

    with pytest.raises(LayoutError, match="change_layout"):
        load(
            make_target(warehouse, BY_DAY_AND_CITY, WITH_HISTORY),
            make_people_df(spark),
            make_march_run(2),
        )


@pytest.mark.parametrize(
    "layout",
    [
        Layout.by("town"),
        Layout.by("City"),
        Layout.by("city", "city"),
        Layout.by("city", "id"),
    ],
    ids=["unknown", "other_case", "repeated", "no_data_column"],
)
def test_invalid_layout_fails_before_any_write(spark, warehouse, layout):
    target = make_target(warehouse, layout)

    with pytest.raises(LayoutError):
        load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))

    assert not target.table.exists()


def test_failed_first_load_leaves_no_table(spark, warehouse):
    target = make_target(warehouse, BY_CITY)

    with pytest.raises(PySparkException):
        load(
            target,
            make_failing_df(make_people_df(spark, (1, "Oslo"))),
            make_march_run(1),
        )

    assert not target.table.exists()
    assert not get_ledger_entries(target)


@pytest.mark.parametrize("policy", [Policy(), WITH_HISTORY], ids=["whole", "history"])
def test_failed_reload_preserves_existing_data(spark, warehouse, policy):
    target = make_target(warehouse, BY_DAY_AND_CITY, policy)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))
    state_before = collect_row_counts(target.read()), get_ledger_entries(target)

    with pytest.raises(PySparkException):
        load(
            target,
            make_failing_df(make_people_df(spark, (2, "Rome"))),
            make_march_run(1),
        )

    assert (
        collect_row_counts(target.read()),
        get_ledger_entries(target),
    ) == state_before
    assert list_database_tables(target.table) == {"people"}


@with_hive_catalog
def test_metastore_partition_value_collision_fails_without_data_loss(spark, warehouse):
    target = make_target(warehouse, BY_CITY)
    load(target, make_people_df(spark, (1, "Oslo")), make_march_run(1))

    with pytest.raises(PySparkException):
        load(
            target, make_people_df(spark, (2, "Rome"), (3, "Rome ")), make_march_run(2)
        )

    assert collect_row_counts(target.read()) == make_row_counts((1, "Oslo"))


def test_completed_run_is_skipped_and_new_run_is_recorded(spark, warehouse):
    target = make_target(warehouse)
    source_df = make_people_df(spark, (1, "Oslo"))
    load(target, source_df, make_march_run(1, "nightly"))

    assert (
        load(target, make_failing_df(source_df), make_march_run(1, "nightly"))
        is Action.ALREADY_DONE
    )
    assert load(target, source_df, make_march_run(1, "by hand")) is Action.RELOAD
    assert get_ledger_entries(target) == make_row_counts(("null", 1), ("null", 1))


@with_both_catalogs
@pytest.mark.parametrize("in_place", [False, True], ids=["swapped", "in_place"])
def test_full_reload_allows_incompatible_type_changes(spark, warehouse, in_place):
    target = make_target(warehouse, Layout.by("grade"), Policy(in_place=in_place))
    load(
        target,
        make_df(spark, "seen date, note int, grade int", (date(2024, 3, 1), 1, 3)),
        make_march_run(1),
    )
    timestamp = datetime(2024, 3, 10, 2, 30)
    retyped_df = make_df(spark, "seen timestamp_ntz, grade string", (timestamp, "007"))

    action = load(target, retyped_df, make_march_run(2))

    assert action is Action.RELOAD
    assert target.read().dtypes == [
        ("seen", "timestamp_ntz"),
        ("note", "int"),
        ("grade", "string"),
    ]
    assert collect_row_counts(target.read()) == make_row_counts(
        (timestamp, None, "007")
    )
    assert (
        list_catalog_partitions(target.table)
        == set(count_files_per_dir(target.table))
        == {"grade=007"}
    )
    assert not list_sibling_dirs(target.table)


@with_both_catalogs
def test_reloads_and_drop_leave_no_orphaned_directories(spark, warehouse):
    target = make_target(warehouse, BY_CITY)

    for day in (1, 2, 3, 4):
        load(
            target,
            make_df(spark, "seen timestamp_ntz, city string", (None, "Oslo")),
            make_march_run(day),
        )
        assert not list_sibling_dirs(target.table)
    table_path = get_table_path(target.table)
    target.table.drop()

    assert not table_path.exists()


@with_both_catalogs
def test_reload_converts_external_table_to_managed_and_keeps_original_files(
    spark, warehouse, tmp_path
):
    target = make_target(warehouse, BY_CITY)
    target.table.create_database()
    writer = make_people_df(spark, (1, "Oslo")).write.partitionBy("city")
    writer.saveAsTable(target.table.identifier, path=str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))

    assert (
        load(target, make_people_df(spark, (2, "Rome")), make_march_run(1))
        is Action.RELOAD
    )

    assert target.table.describe().managed
    assert collect_row_counts(target.read()) == make_row_counts((2, "Rome"))
    assert list_catalog_partitions(target.table) == {"city=Rome"}
    assert set(tmp_path.rglob("*")) == paths_before


def test_in_place_reload_keeps_external_table_location(spark, warehouse, tmp_path):
    target = make_target(warehouse, policy=Policy(in_place=True))
    target.table.create_database()
    make_people_df(spark, (1, "Oslo")).write.saveAsTable(
        target.table.identifier, path=str(tmp_path / "t")
    )

    load(target, make_people_df(spark, (2, "Rome")), make_march_run(1))

    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "t"))
    ) == make_row_counts((2, "Rome"))


@pytest.mark.parametrize(
    ("catalog", "form"), [("in-memory", "USING orc"), ("hive", "STORED AS PARQUET")]
)
@pytest.mark.parametrize("policy", [Policy(), WITH_HISTORY], ids=["whole", "history"])
def test_reload_migrates_table_from_another_storage_format(
    spark, warehouse, form, policy
):
    target = make_target(warehouse, BY_DAY, policy)
    table_name = target.table.identifier
    target.table.create_database()
    spark.sql(
        f"CREATE TABLE {table_name} (id int, city string, day string) {form} PARTITIONED BY (day)"
    )
    spark.sql(
        f"INSERT INTO {table_name} PARTITION (day = '2024-02-29') VALUES (1, 'Oslo')"
    )

    assert (
        load(target, make_people_df(spark, (2, "Rome")), make_march_run(1))
        is Action.RELOAD
    )

    assert target.table.describe().managed
    assert collect_row_counts(target.read(), "id") == make_row_counts(
        (2,), *[(1,)] * policy.keep_history
    )
    assert len(list_data_files(target.table)) == 1 + policy.keep_history
    assert not list_sibling_dirs(target.table)


def test_load_preserves_unrelated_directory_at_default_table_path(spark, warehouse):
    load(
        first_target := warehouse.target("a.b", "ods.first"),
        make_people_df(spark),
        make_march_run(1),
    )
    unrelated_file = get_table_path(first_target.table).parent / "people" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()

    for day in (1, 2):
        load(
            make_target(warehouse),
            make_people_df(spark, (1, "Oslo")),
            make_march_run(day),
        )

    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]
