"""Tests for dropping, registering, repairing and compacting table partitions."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tableferry import Layout, LoadError, load
from tableferry.functions.partitions import DEFAULT_PARTITION
from tableferry.operators import partitions, selection
from tableferry.operators.compaction import compact
from tableferry.operators.history import change_layout
from tableferry.operators.incremental import upsert_modified
from tableferry.operators.partitions import drop_partitions, register_partitions, repair
from tableferry.scratch import get_scratch_root
from tableferry.sources.inventory import partition_files
from tests.support import (
    EDGE_CASE_VALUES,
    collect_row_counts,
    make_row_counts,
    list_data_files,
    count_files_per_dir,
    get_table_path,
    make_df,
    with_both_catalogs,
    with_hive_catalog,
    list_catalog_partitions,
    make_march_run,
)

SCHEMA = "id int, city string, grade int"
PARTITION_COLUMNS = ["city", "grade"]

EDGE_CASE_ROWS = [(1, value, 1) for value in EDGE_CASE_VALUES] + [(2, None, None)]
OTHER_ROWS = [(3, "plain", 2), (4, None, 1), (5, "plain", None)]


def create_loaded_table(warehouse, rows):
    target = warehouse.target("crm.people", "ods.people", Layout.by(*PARTITION_COLUMNS))
    load(target, make_df(warehouse.spark, SCHEMA, *rows), make_march_run(1))
    return target.table


def write_bypassing_catalog(table, rows):
    make_df(table.spark, SCHEMA, *rows).write.parquet(
        table.describe().location, "overwrite", PARTITION_COLUMNS
    )


@pytest.fixture(autouse=True)
def several_statements(monkeypatch):
    monkeypatch.setattr(partitions, "PARTITIONS_PER_STATEMENT", 8)


@with_both_catalogs
def test_drop_removes_only_batch_partitions_from_catalog_and_storage(spark, warehouse):
    table = create_loaded_table(warehouse, EDGE_CASE_ROWS + OTHER_ROWS)
    files_before = list_data_files(table)
    batch_df = make_df(
        spark, SCHEMA, *EDGE_CASE_ROWS[:-1], (9, "", None), (9, "unknown", 1)
    )

    for _ in range(2):
        drop_partitions(table, batch_df)

        assert collect_row_counts(table.read()) == make_row_counts(*OTHER_ROWS)
        assert list_data_files(table) < files_before
        assert (
            len(list_data_files(table))
            == len(list_catalog_partitions(table))
            == len(OTHER_ROWS)
        )


@with_hive_catalog
def test_drop_preserves_partitions_with_similar_names(spark, warehouse):
    rows = [(1, "a.b", 1), (2, "a_b", 1), (3, "St. Olaf", 1)]
    table = create_loaded_table(warehouse, rows)

    drop_partitions(table, make_df(spark, SCHEMA, rows[2], (9, "...", 1)))
    with pytest.raises(LoadError, match="similar names"):
        drop_partitions(table, make_df(spark, SCHEMA, rows[0]))

    assert collect_row_counts(table.read()) == make_row_counts(*rows[:2])


@with_both_catalogs
def test_register_adds_only_batch_partitions_to_catalog(spark, warehouse):
    table = create_loaded_table(warehouse, [])
    write_bypassing_catalog(table, EDGE_CASE_ROWS + OTHER_ROWS)
    files_before = list_data_files(table)
    assert table.read().isEmpty()

    for _ in range(2):
        register_partitions(table, make_df(spark, SCHEMA, *EDGE_CASE_ROWS))

        assert collect_row_counts(table.read()) == make_row_counts(*EDGE_CASE_ROWS)
        assert list_data_files(table) == files_before


@with_both_catalogs
def test_repair_syncs_catalog_with_partition_directories(warehouse):
    table = create_loaded_table(warehouse, [(1, "a:b", 1), (2, "o'br", 1)])
    rows = [(3, "a:b", 1), (4, "a/b=c d", 2), (5, None, None)]
    write_bypassing_catalog(table, rows)
    files_before = list_data_files(table)

    changes_df = repair(table)

    assert collect_row_counts(changes_df) == make_row_counts(
        ("a:b", "1", "kept"),
        ("o'br", "1", "dropped"),
        ("a/b=c d", "2", "added"),
        (DEFAULT_PARTITION, DEFAULT_PARTITION, "added"),
    )
    assert collect_row_counts(table.read()) == make_row_counts(*rows)
    assert list_data_files(table) == files_before


@with_both_catalogs
def test_compaction_rewrites_only_partitions_exceeding_max_files(spark, warehouse):
    table = create_loaded_table(
        warehouse, [(0, "calm", 1), (0, "a:b", 1), (0, None, None)]
    )
    table.append(make_df(spark, SCHEMA, (1, "calm", 1)))
    for row_id in (1, 2):
        table.append(make_df(spark, SCHEMA, (row_id, "a:b", 1), (0, None, None)))
    rows_before = collect_row_counts(table.read())
    retained_files = {path for path in list_data_files(table) if "calm" in path}

    file_counts_before = collect_row_counts(partition_files(table), "city", "n_files")

    assert compact(table, max_files=2) == 2

    assert file_counts_before == make_row_counts(
        ("calm", 2), ("a:b", 3), (DEFAULT_PARTITION, 3)
    )
    assert sorted(count_files_per_dir(table).values()) == [1, 1, 2]
    assert retained_files < list_data_files(table)
    assert collect_row_counts(table.read()) == rows_before


@with_both_catalogs
def test_compaction_lists_files_one_partition_group_at_a_time(
    spark, warehouse, monkeypatch
):
    table = create_loaded_table(warehouse, EDGE_CASE_ROWS)
    table.append(make_df(spark, SCHEMA, *EDGE_CASE_ROWS))
    df_class, listings = type(table.read()), []
    original_input_files = df_class.inputFiles

    def spy_input_files(df):
        listings.append(original_input_files(df))
        return listings[-1]

    monkeypatch.setattr(df_class, "inputFiles", spy_input_files)
    monkeypatch.setattr(selection, "PARTITIONS_PER_GROUP", 8)

    assert compact(table, max_files=1) == len(EDGE_CASE_ROWS)

    assert list(map(len, listings)) == [16, 16, 8]
    assert set(count_files_per_dir(table).values()) == {1}
    assert collect_row_counts(table.read()) == make_row_counts(*EDGE_CASE_ROWS * 2)


def test_compaction_skips_unregistered_partitions(spark, warehouse):
    table = create_loaded_table(warehouse, [])
    for _ in range(2):
        make_df(spark, SCHEMA, *OTHER_ROWS).write.parquet(
            table.entry.location, "append", PARTITION_COLUMNS
        )
    files_before = list_data_files(table)

    assert compact(table, max_files=1) == 0
    assert list_data_files(table) == files_before


def test_compaction_and_repair_clean_up_scratch_directory(spark, warehouse):
    table = create_loaded_table(warehouse, OTHER_ROWS)
    table.append(make_df(spark, SCHEMA, *OTHER_ROWS))
    paths_before = set(Path(get_scratch_root(spark)).iterdir())

    assert compact(table, max_files=1) == repair(table).count() == 3

    assert set(Path(get_scratch_root(spark)).iterdir()) == paths_before


def test_compaction_of_an_unpartitioned_table(spark, warehouse):
    table = warehouse.table("ods.numbers")
    source_df = spark.range(60, numPartitions=6)
    table.create(source_df.schema)
    table.append(source_df)

    compact(table, max_files=2)
    compacted_files = list_data_files(table)
    compact(table, max_files=2)

    assert len(compacted_files) <= 2
    assert list_data_files(table) == compacted_files
    assert collect_row_counts(table.read()) == collect_row_counts(source_df)


def test_compaction_preserves_rows_appended_by_another_session(spark, warehouse):
    table = create_loaded_table(warehouse, [(1, "Oslo", 1)])
    other_session = spark.newSession()
    assert table.read().count() == 1
    replace(table, spark=other_session).append(
        make_df(other_session, SCHEMA, (2, "Oslo", 1))
    )

    compact(table, max_files=1)

    assert collect_row_counts(table.read(), "id") == make_row_counts((1,), (2,))


def test_rewrites_fail_while_interrupted_write_has_data_in_staging(spark, warehouse):
    rows = [(1, "Oslo", 1), (2, "Rome", 1)]
    table = create_loaded_table(warehouse, rows)
    target = warehouse.target("crm.people", "ods.people", Layout.by(*PARTITION_COLUMNS))
    updates_df = make_df(spark, SCHEMA, (3, "Rome", 1))
    table_path = get_table_path(table)
    (table_path / ".spark-staging-1").mkdir()
    staged_partition = (table_path / "city=Rome").rename(
        table_path / ".spark-staging-1" / "city=Rome"
    )
    rewrites = [
        lambda: upsert_modified(target, updates_df, ["id"], "id", make_march_run(2)),
        lambda: compact(table),
        lambda: change_layout(target, Layout.by("grade"), make_march_run(2)),
    ]

    for rewrite in rewrites:
        with pytest.raises(LoadError, match="spark-staging-1"):
            rewrite()
    staged_partition.rename(table_path / "city=Rome")
    for rewrite in rewrites:
        rewrite()

    assert collect_row_counts(table.read(), "id", "city", "grade") == make_row_counts(
        *rows, (3, "Rome", 1)
    )
