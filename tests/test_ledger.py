"""Tests that the ledger is append-only and matches recorded runs exactly."""

from __future__ import annotations

import pytest

from tableferry import Action, Run, Warehouse, load
from tableferry.catalog.ledger import ENTRY_COLUMNS
from tests.support import (
    collect_row_counts,
    make_row_counts,
    list_data_files,
    make_failing_df,
    make_df,
    with_both_catalogs,
    make_march_run,
)

LEGACY_ROWS = [("a.b", "c.d", "null"), ("a.b", "c.d", "null"), ("a.b", "C.D", "cut='")]


def test_import_entries_preserves_rows_and_is_idempotent(spark, warehouse):
    legacy_df = make_df(
        spark, ", ".join(f"{name} string" for name in ENTRY_COLUMNS), *LEGACY_ROWS
    )
    warehouse.ledger.import_entries(legacy_df, "past")
    files_before = list_data_files(warehouse.ledger.table)

    load(warehouse.target("a.b", "c.d"), spark.range(1), make_march_run(1))
    warehouse.ledger.import_entries(legacy_df, "past")

    assert collect_row_counts(
        warehouse.ledger.read(), *ENTRY_COLUMNS
    ) == make_row_counts(*LEGACY_ROWS, ("a.b", "c.d", "null"))
    assert files_before < list_data_files(warehouse.ledger.table)


@with_both_catalogs
def test_is_recorded_distinguishes_similar_runs_and_source_names(spark, warehouse):
    target = warehouse.target("a_b.c", "d.e")
    run_name = "o'clock 02:00"

    load(target, spark.range(1), make_march_run(1, run_name))

    assert target.is_recorded(make_march_run(1, run_name))
    assert not any(
        map(
            target.is_recorded,
            [
                make_march_run(2, run_name),
                Run(None, run_name),
                make_march_run(1, "o'clock"),
            ],
        )
    )
    assert not warehouse.target("a.b.c", "d.e").is_recorded(make_march_run(1, run_name))


def test_run_is_not_recorded_until_mirror_write_succeeds(spark, tmp_path):
    mirror_calls = []

    def flaky_mirror(entries_df):
        mirror_calls.append(collect_row_counts(entries_df, *ENTRY_COLUMNS))
        if len(mirror_calls) == 1:
            raise OSError("the database is down")

    warehouse = Warehouse(
        spark, ledger_mirror=flaky_mirror, prefix="mirrored_", location=str(tmp_path)
    )
    target = warehouse.target("a.b", "c.d")
    run = make_march_run(1)
    with pytest.raises(OSError):
        load(target, spark.range(1), run)

    assert load(target, make_failing_df(spark.range(1)), run) is Action.RECORD_ONLY
    assert mirror_calls[-1] == make_row_counts(("a.b", "c.d", "null"))
    assert target.is_recorded(run)
