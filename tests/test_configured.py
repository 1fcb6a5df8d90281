"""Tests for control-table-driven loads through the Python API and the CLI."""

from __future__ import annotations

import logging
from unittest import mock
from uuid import uuid4

import pytest

from tableferry import Layout, LoadError, load_source, load_sources
from tableferry.catalog.ledger import Ledger
from tableferry.cli import main
from tableferry.plans.control import CONTROL_COLUMNS, find_control_rows
from tests.support import (
    collect_row_counts,
    make_row_counts,
    execute,
    make_failing_df,
    make_df,
    make_march_run,
    list_database_tables,
)

# The credentials and host are dummy test values.
PASSWORD = "made-up-password"
VALID_CONTROL_ROW = {
    "msl_dbase": "crm",
    "msl_user": "app",
    "msl_passwd": PASSWORD,
    "msl_host": "db.invalid",
    "hv_dbase": "ods",
    "doornot": "do",
    "choose": "notadd",
    "notadd_column": "city",
    "add_column": "day",
    "column_union": "false",
}


def make_control_row(name, **overrides) -> tuple:
    row = {"msl_table": name, "hv_table": name, **VALID_CONTROL_ROW, **overrides}
    return tuple(
        row[column.removeprefix("hv_partition_")] for column in CONTROL_COLUMNS
    )


def control(spark, *rows):
    schema = ", ".join(
        ["control_id bigint", *(f"{name} string" for name in CONTROL_COLUMNS)]
    )
    return make_df(
        spark, schema, *((control_id, *row) for control_id, row in enumerate(rows))
    )


def make_people_df(spark):
    return make_df(
        spark,
        "id int, city string, grade int",
        (1, "Oslo", 1),
        (2, "", 1),
        (3, None, 1),
    )


@pytest.mark.parametrize(
    ("fields", "layout"),
    [
        ({"doornot": "not", "choose": "misspelt", "add_column": "a,b"}, Layout()),
        ({"notadd_column": " city ,, grade,"}, Layout.by("city", "grade")),
        ({"choose": "add", "notadd_column": None}, Layout.by_load_date("day")),
        ({"column_union": "true", "choose": None}, Layout.by_load_date("day", "city")),
    ],
    ids=["none", "existing", "added", "both"],
)
def test_layout_comes_from_latest_control_row_with_exact_name(spark, fields, layout):
    rows = [
        make_control_row("p", doornot="?"),
        make_control_row("p", **fields),
        make_control_row("P"),
    ]

    [row] = find_control_rows(control(spark, *rows), ["p"])

    row.check()
    assert row.layout == layout
    assert PASSWORD not in repr(row)


@pytest.mark.parametrize(
    "fields",
    [
        {"msl_table": "other"},
        {"hv_table": None},
        {"hv_dbase": "ods; DROP"},
        {"doornot": "Do"},
        {"column_union": None},
        {"notadd_column": " , "},
        {"notadd_column": "town"},
        {"notadd_column": "city,city"},
        {"choose": "add", "add_column": "a,b"},
    ],
    ids=str,
)
def test_invalid_control_row_fails_before_any_write(spark, warehouse, fields):
    control_df = control(spark, make_control_row("people", **fields))

    with pytest.raises(LoadError):
        load_source(
            warehouse,
            control_df,
            "people",
            lambda _: make_people_df(spark),
            make_march_run(1),
        )

    assert not spark.catalog.databaseExists(warehouse.table("ods.people").database)


def test_failures_are_isolated_and_retry_loads_only_failed_sources(
    spark, warehouse, caplog
):
    control_df = control(
        spark,
        make_control_row("broken"),
        make_control_row("misspelt", choose="Add"),
        make_control_row("split"),
        make_control_row("whole", doornot="not"),
    )
    source_names = ["broken", "misspelt", "split", "whole", "unknown"]
    run = make_march_run(1, "nightly")

    def run_nightly_load(*failing_sources):
        def read_source(row):
            return (
                make_failing_df(make_people_df(spark))
                if row.source_table in failing_sources
                else make_people_df(spark)
            )

        return collect_row_counts(
            load_sources(warehouse, control_df, source_names, read_source, run)
        )

    other_results = [
        ("misspelt", "invalid", None, None, None),
        ("split", "loaded", "ods.split", 3, 2),
        ("whole", "loaded", "ods.whole", 3, 0),
        ("unknown", "no_control", None, None, None),
    ]
    with caplog.at_level(logging.INFO, "tableferry"):
        assert run_nightly_load("broken") == make_row_counts(
            ("broken", "failed", None, None, None), *other_results
        )
    assert list_database_tables(warehouse.table("ods.any")) == {"split", "whole"}
    assert PASSWORD not in caplog.text

    assert run_nightly_load("split", "whole") == make_row_counts(
        ("broken", "loaded", "ods.broken", 3, 2), *other_results
    )


def test_ledger_failure_drops_new_table_and_keeps_existing_table(spark, warehouse):
    control_df = control(spark, make_control_row("old"), make_control_row("new"))
    load_source(
        warehouse, control_df, "old", lambda _: make_people_df(spark), make_march_run(1)
    )

    with mock.patch.object(Ledger, "record", side_effect=OSError):
        report_df = load_sources(
            warehouse,
            control_df,
            ["old", "new"],
            lambda _: make_people_df(spark),
            make_march_run(2),
        )

    assert collect_row_counts(report_df, "status") == {("failed",): 2}
    assert list_database_tables(warehouse.table("ods.old")) == {"old"}


def test_sources_sharing_a_target_load_in_control_table_order(spark, warehouse):
    control_df = control(
        spark, make_control_row("b", hv_table="t"), make_control_row("a", hv_table="T")
    )

    def read_source(row):
        return make_df(spark, "id int, city string", (1, row.source_table))

    load_sources(warehouse, control_df, ["a", "b"], read_source, make_march_run(1))

    assert collect_row_counts(warehouse.table("ods.t").read()) == make_row_counts(
        (1, "a")
    )


@pytest.fixture
def ods() -> str:
    """Return a unique database name per test, since the CLI is not sandboxed."""
    return f"ods_{uuid4().hex}"


def test_cli_undo_rolls_back_latest_load(spark, tmp_path, ods):
    control(spark, make_control_row("people", hv_dbase=ods)).createTempView(ods)
    for name, df in {
        "right": make_people_df(spark),
        "wrong": make_people_df(spark).filter("id = 1"),
    }.items():
        df.write.parquet(str(tmp_path / name / "people.parquet"))
        run_args = f"--ledger {ods}.ledger --run-date 2024-03-01 --run-name {name}"
        load_command = f"load people --control {ods} --extracts {tmp_path / name} --keep-previous {run_args}"
        assert main(load_command.split()) == 0

    assert main(f"undo {ods}.people --source crm.people {run_args}".split()) == 0

    assert spark.table(f"{ods}.people").count() == 3


def test_cli_loads_extracts_and_runs_table_maintenance(spark, tmp_path, ods):
    make_people_df(spark).repartition(3).write.parquet(str(tmp_path / "people.parquet"))
    control(
        spark, make_control_row("people", hv_dbase=ods, choose="add")
    ).createTempView(ods)
    load_command = f"load --control {ods} --extracts {tmp_path} --ledger {ods}.ledger --keep-history"

    assert main(f"{load_command} --run-date 2024-03-01 people".split()) == 0
    assert main(f"{load_command} --run-date 2024-03-02 people unknown".split()) == 1
    for command in [
        "expire --date-column day --keep-days 1 --run-date 2024-03-02",
        "compact --max-files 1",
        "repair",
    ]:
        assert main([*command.split(), f"{ods}.people"]) == 0

    stored_df = spark.table(f"{ods}.people")
    assert collect_row_counts(stored_df, "day") == make_row_counts(
        *[("2024-03-02",)] * 3
    )
    assert len(stored_df.inputFiles()) == 1


def test_cli_runs_job(spark, data_dir, tmp_path):
    assert (
        main(["job", "approx_read_bounds", data_dir, "--output", str(tmp_path / "out")])
        == 0
    )

    assert spark.read.parquet(str(tmp_path / "out")).count() == 16
