"""Test every dry run and audit on a small synthetic warehouse against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tableferry import LoadError, load_source
from tableferry.jobs import audits, planning
from tableferry.jobs.registry import discover_jobs
from tableferry.jobs.school import WAREHOUSE_ROOT
from tableferry.sources.extracts import read_extract
from tests.odd_tables import write_tables
from tests.support import (
    collect_row_counts,
    make_row_counts,
    make_df,
    make_march_run,
    get_physical_plan,
)

ODS = f"{WAREHOUSE_ROOT}/ods.db"
JDBC_URL = "jdbc:mysql://db.invalid:3306/crm?characterEncoding=utf-8"
LONG_AGO = datetime(2024, 2, 1)
TODAY = datetime(2024, 3, 1, 8)

# Control row partition settings: enable flag, mode, existing columns, added columns, union flag.
FULL_LOAD_CONFIG = ("not", None, None, None, None)
DAILY_LOAD_CONFIG = ("do", "add", None, "update_time", "false")

CONTROL_ROWS = [
    (1, "old", "visit", "retired", FULL_LOAD_CONFIG),
    (2, "crm", "visit", "visit", DAILY_LOAD_CONFIG),
    (3, "crm", "person", "person", ("do", "notadd", " city,", None, "false")),
    (4, "crm", "guest", "Person", FULL_LOAD_CONFIG),
    (5, "crm", "typo", "typo", ("Do", "add", None, "update_time", "false")),
    (6, "crm", "gone", "gone", FULL_LOAD_CONFIG),
    (7, "crm", "sale", "sale", ("do", None, "shop,shop", "update_time", "true")),
]
SOURCE_SCHEMAS = {
    ("old", "visit"): "id int",
    ("crm", "visit"): "id string, update_time date",
    ("crm", "person"): "id bigint, city string, Name string",
    ("crm", "guest"): "id int",
    ("crm", "typo"): "id double",
    ("crm", "sale"): "id int",
    ("crm", "spare"): "id int",
}
# Table name -> (data columns, partition columns).
TARGET_SCHEMAS = {
    "visit": ("id int", "update_time string"),
    "Visit": ("id int", "update_time string"),
    "person": ("id int, name string", "city string"),
    "typo": ("id int", ""),
    "gone": ("id int", "day string"),
    "retired": ("id int", ""),
    "manual": ("id int", ""),
}
LEDGER_ROWS = [
    ("crm.visit", "ods.visit", "update_time='2024-02-26'"),
    ("crm.visit", "ods.visit", "update_time='2024-02-29'"),
    ("old.visit", "ods.visit", "update_time='2024-02-29'"),
    ("old.visit", "ods.retired", "null"),
    ("crm.person", "ods.person", "city='o'br'"),
    ("crm.person", "ods.PERSON", "city="),
]
PARTITIONS = [
    ("visit", "update_time=2024-02-29"),
    ("visit", "update_time=2024-02-10"),
    ("person", "city=o%27br"),
]
FILES = [
    ("visit/update_time=2024-02-21/a.parquet", 20, LONG_AGO),
    ("visit/update_time=2024-02-26/a.parquet", 70, LONG_AGO),
    ("visit/update_time=2024-02-29/a.parquet", 100, LONG_AGO),
    ("visit/update_time=2024-02-29/b.parquet", 0, LONG_AGO),
    ("visit/_temporary/0/running.parquet", 3, TODAY),
    ("person/grade=1/a.parquet", 5, LONG_AGO),
    ("person/_temporary/0/left.parquet", 7, LONG_AGO),
    ("manual__tableferry_v0123abcd/a.parquet", 1, LONG_AGO),
    ("dropped/_SUCCESS", 0, TODAY),
    ("dropped/a.parquet", 9, LONG_AGO),
]
DECLARED_COLUMNS = [
    ("crm", "visit", "day", 1, "date", 2),
    ("crm", "visit", "id", 2, "BIGINT(20) unsigned", 1),
    ("crm", "person", "kind", 1, "enum('int')", 1),
    ("crm", "person", "id", 2, "int", 2),
    ("crm", "guest", "id", 1, "int", None),
]

EXPECTED = {
    planning.control_resolve: [
        ("visit", 2, 2, "crm.visit", "ods.visit", JDBC_URL),
        ("person", 1, 3, "crm.person", "ods.person", JDBC_URL),
        ("guest", 1, 4, "crm.guest", "ods.Person", JDBC_URL),
        ("typo", 1, 5, "crm.typo", "ods.typo", JDBC_URL),
        ("gone", 1, 6, "crm.gone", "ods.gone", JDBC_URL),
        ("sale", 1, 7, "crm.sale", "ods.sale", JDBC_URL),
    ],
    planning.partition_layout_plan: [
        (1, "none", ""),
        (2, "add", "update_time"),
        (3, "notadd", "city"),
        (4, "none", ""),
        (5, "invalid", None),
        (6, "none", ""),
        (7, "both", "update_time,shop,shop"),
    ],
    planning.control_validate: [
        (1, "superseded"),
        (5, "bad_flag"),
        (7, "bad_existing_list"),
        (7, "unknown_column"),
    ],
    planning.load_action_plan: [
        ("visit", 2, "reload", None),
        ("person", 3, "evolve", "Name"),
        ("guest", 4, "create", None),
        ("typo", 5, "reload", None),
        ("gone", 6, "no_source", None),
        ("sale", 7, "create", None),
    ],
    planning.source_read_plan: [
        ("crm", "visit", "id,day", "ranges", "id"),
        ("crm", "person", "kind,id", "other_key", None),
        ("crm", "guest", None, "no_key", None),
    ],
    planning.schema_drift: [
        ("visit", "id", "retyped", "string", "int", False),
        ("visit", "update_time", "retyped", "date", "string", False),
        ("person", "id", "retyped", "bigint", "int", False),
        ("person", "Name", "added", "string", None, True),
        ("person", "name", "dropped", None, "string", True),
        ("typo", "id", "retyped", "double", "int", False),
    ],
    planning.type_change_plan: [
        ("visit", "id", "string", "int", None, "retype"),
        ("person", "id", "bigint", "int", "bigint", "rebuild"),
        ("typo", "id", "double", "int", "double", "invalid_control"),
    ],
    planning.layout_drift: [("gone", "ods.gone", "", "day")],
    planning.target_conflicts: [
        ("person", 3, "ods.person", 2),
        ("guest", 4, "ods.person", 2),
    ],
    planning.source_coverage: [
        ("old", "visit", "shadowed", 2),
        ("crm", "visit", "loaded", 2),
        ("crm", "person", "loaded", 2),
        ("crm", "guest", "never_loaded", 0),
        ("crm", "typo", "never_loaded", 0),
        ("crm", "sale", "never_loaded", 0),
        ("crm", "gone", "source_gone", 0),
        ("crm", "spare", "unconfigured", 0),
    ],
    planning.unloaded_targets: [
        ("ods.typo", "invalid_control", 0),
        ("ods.gone", "source_gone", 0),
        ("ods.retired", "superseded", 1),
        ("ods.manual", "unconfigured", 0),
    ],
    planning.rebuild_impact: [("person", "ods.person", 1, 1, 1, 2, 12)],
    audits.ledger_parse: [
        ("ods.visit", "update_time='2024-02-26'", 1, "ok", "update_time", "2024-02-26"),
        ("ods.visit", "update_time='2024-02-29'", 1, "ok", "update_time", "2024-02-29"),
        ("ods.retired", "null", 0, "unpartitioned", None, None),
        ("ods.person", "city='o'br'", 1, "ok", "city", "o'br"),
        ("ods.PERSON", "city=", 0, "malformed", None, None),
    ],
    audits.ledger_target_summary: [
        ("ods.visit", 3, 2, 2, 2, date(2024, 2, 29)),
        ("ods.retired", 1, 1, 0, 1, None),
        ("ods.person", 1, 1, 1, 1, None),
        ("ods.PERSON", 1, 1, 1, 1, None),
    ],
    audits.ledger_missing_days: [
        ("ods.visit", date(2024, 2, 27), date(2024, 2, 28), 2, False),
        ("ods.visit", date(2024, 3, 1), date(2024, 3, 1), 1, True),
    ],
    audits.ledger_catalog_audit: [
        ("ods.visit", "update_time='2024-02-10'", "catalog_only", 0),
        ("ods.visit", "update_time='2024-02-26'", "ledger_only", 1),
        ("ods.visit", "update_time='2024-02-29'", "both", 2),
        ("ods.person", "city='o'br'", "both", 1),
        ("ods.person", "city=", "ledger_only", 1),
    ],
    audits.lineage_groups: [
        ("source", "crm.visit", "crm.visit", 2, 2),
        ("source", "old.visit", "crm.visit", 2, 2),
        ("target", "ods.visit", "crm.visit", 2, 2),
        ("target", "ods.retired", "crm.visit", 2, 2),
        ("source", "crm.person", "crm.person", 1, 1),
        ("target", "ods.person", "crm.person", 1, 1),
    ],
    audits.catalog_storage_audit: [
        (f"{ODS}/visit/update_time=2024-02-10", "no_data", 0, 0),
        (f"{ODS}/visit/update_time=2024-02-21", "unregistered", 1, 20),
        (f"{ODS}/visit/update_time=2024-02-26", "unregistered", 1, 70),
        (f"{ODS}/visit/update_time=2024-02-29", "ok", 2, 100),
        (f"{ODS}/person/city=o%27br", "no_data", 0, 0),
        (f"{ODS}/person/grade=1", "unregistered", 1, 5),
    ],
    audits.file_count_audit: [
        (f"{ODS}/visit/update_time=2024-02-29", 2, 1, 100, 1, False)
    ],
    audits.orphan_table_folders: [("ods", "dropped", 2, 9, TODAY)],
    audits.abandoned_write_audit: [(f"{ODS}/person/_temporary", 1, 7, LONG_AGO)],
    audits.folder_layout_audit: [("ods.person", "grade", "city", 1, 5)],
    audits.retention_impact: [("ods.visit", 3, 1, 20, False)],
    audits.snapshot_size_forecast: [("ods.visit", 3, 10.0, 410.0)],
}


def parse_columns(ddl: str) -> list[tuple[str, int, str]]:
    fields = (column.split() for column in ddl.split(", ") if column)
    return [
        (name, position, data_type)
        for position, (name, data_type) in enumerate(fields, start=1)
    ]


@pytest.fixture
def listings(spark, tmp_path) -> str:
    tables = {
        "load_control": [
            (
                control_id,
                *source,
                "app",
                "made-up",
                "db.invalid",
                "ods",
                target,
                *config,
            )
            for control_id, *source, target, config in CONTROL_ROWS
        ],
        "source_columns": [
            (*name, *row)
            for name in SOURCE_SCHEMAS
            for row in parse_columns(SOURCE_SCHEMAS[name])
        ],
        "source_declarations": DECLARED_COLUMNS,
        "target_columns": [
            (
                "ods",
                table,
                name,
                position,
                data_type,
                position if is_partition else None,
            )
            for table, schemas in TARGET_SCHEMAS.items()
            for is_partition, ddl in enumerate(schemas)
            for name, position, data_type in parse_columns(ddl)
        ],
        "load_ledger": LEDGER_ROWS,
        "catalog_partitions": [
            ("ods", *row, "/".join([ODS, *row])) for row in PARTITIONS
        ],
        "warehouse_files": [(f"{ODS}/{path}", *rest) for path, *rest in FILES],
    }
    write_tables(tmp_path, tables)
    return str(tmp_path)


@pytest.mark.parametrize(
    "job", discover_jobs(planning, audits).values(), ids=lambda job: job.__name__
)
def test_job_returns_expected_rows(spark, listings, job):
    assert collect_row_counts(job(spark, listings)) == make_row_counts(*EXPECTED[job])


def test_type_change_plan_scans_each_input_once_without_broadcast(spark, listings):
    plan = get_physical_plan(planning.type_change_plan(spark, listings))

    assert "Broadcast" not in plan
    assert plan.count("FileScan") == 3


def test_type_change_plan_ignores_null_names_and_types(spark, tmp_path):
    targets = {"named": "named", "nameless": None}
    source_columns = [("id", 1, "bigint"), (None, 2, "date"), ("note", 3, None)]
    target_columns = [("id", 1, "int", None), ("note", 2, "string", None)]
    tables = {
        "load_control": [
            (
                control_id,
                "crm",
                source,
                "app",
                "made-up",
                "db.invalid",
                "ods",
                target,
                *FULL_LOAD_CONFIG,
            )
            for control_id, (source, target) in enumerate(targets.items())
        ],
        "source_columns": [
            ("crm", name, *row) for name in targets for row in source_columns
        ],
        "target_columns": [
            ("ods", name, *row) for name in targets.values() for row in target_columns
        ],
    }
    write_tables(tmp_path, tables)

    plan_df = planning.type_change_plan(spark, str(tmp_path))

    assert collect_row_counts(plan_df) == make_row_counts(
        ("named", "id", "bigint", "int", "bigint", "retype")
    )


def test_type_change_plan_matches_actual_loads(spark, warehouse, listings):
    control = read_extract(spark, listings, "load_control")

    for name, column, source_type, target_type, _, expected_outcome in EXPECTED[
        planning.type_change_plan
    ]:
        table, (data_ddl, partition_ddl) = (
            warehouse.table(f"ods.{name}"),
            TARGET_SCHEMAS[name],
        )
        schema = make_df(
            spark, ", ".join(filter(None, ["unloaded int", data_ddl, partition_ddl]))
        ).schema
        table.create(
            schema,
            [partition_column for partition_column, *_ in parse_columns(partition_ddl)],
        )
        source = make_df(spark, SOURCE_SCHEMAS["crm", name])

        try:
            load_source(warehouse, control, name, lambda _: source, make_march_run(1))
            actual_outcome = (
                "retype" if "unloaded" in table.read().columns else "rebuild"
            )
        except LoadError:
            actual_outcome = "invalid_control"

        expected_type = (
            target_type if expected_outcome == "invalid_control" else source_type
        )
        assert (actual_outcome, dict(table.read().dtypes)[column]) == (
            expected_outcome,
            expected_type,
        )
