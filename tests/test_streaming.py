"""Tests for streaming queries that fail partway through a micro-batch and replay it on restart."""

from __future__ import annotations

from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tableferry import Layout, load
from tableferry.catalog.ledger import Ledger
from tableferry.catalog.table import Table
from tableferry.operators import positions
from tableferry.operators.merge import ChangeLogSpec
from tableferry.scratch import ScratchDir
from tableferry.streaming import batches
from tableferry.streaming.append import start_appending
from tableferry.streaming.batches import read_file_stream
from tableferry.streaming.changes import start_merging
from tableferry.streaming.manifest import arrival_metrics, start_manifest
from tests.support import (
    collect_row_counts,
    make_row_counts,
    list_data_files,
    get_table_path,
    make_df,
    write_uncommitted_rows,
    get_ledger_entries,
    list_catalog_partitions,
    make_march_run,
)


class FileStreamHarness:
    """Runs a file stream over an input directory, reusing one checkpoint across restarts."""

    def __init__(self, spark, base_dir, columns, start):
        self.spark = spark
        self.folder = base_dir
        self.columns = columns
        self.start = start

    def deliver(self, *rows):
        batch_df = make_df(self.spark, self.columns, *rows).coalesce(1)
        batch_df.write.parquet(str(self.folder / "inbox"), "append")
        self.drain()

    def drain(self):
        schema = StructType.fromDDL(self.columns)
        stream_df = read_file_stream(self.spark, str(self.folder / "inbox"), schema)
        self.start(stream_df, str(self.folder / "checkpoint")).awaitTermination()

    def deliver_with_failure(self, patch_target, method, *rows):
        """Process `rows` with `method` of `patch_target` patched to fail, then restart."""
        with mock.patch.object(patch_target, method, side_effect=OSError("lost")):
            with pytest.raises(StreamingQueryException, match="lost"):
                self.deliver(*rows)
        self.drain()


def make_append_harness(target, base_dir) -> FileStreamHarness:
    return FileStreamHarness(
        target.table.spark,
        base_dir,
        "id int, seen timestamp_ntz",
        lambda stream_df, checkpoint: start_appending(
            target, stream_df, ["id"], "seen", checkpoint
        ),
    )


def make_merge_harness(target, base_dir) -> FileStreamHarness:
    return FileStreamHarness(
        target.table.spark,
        base_dir,
        "change_id bigint, change_type string, id int, city string",
        lambda stream_df, checkpoint: start_merging(
            target, stream_df, ChangeLogSpec(("id",)), checkpoint
        ),
    )


def at(day: int) -> datetime:
    return datetime(2024, 3, day, 23, 30)


@pytest.mark.parametrize(
    "layout", [Layout(), Layout.by_load_date("day")], ids=["whole", "by_day"]
)
def test_replayed_batch_is_appended_and_recorded_once(warehouse, tmp_path, layout):
    target = warehouse.target("crm.visits", "ods.visits", layout)
    harness = make_append_harness(target, tmp_path)

    harness.deliver((1, at(9)))
    harness.deliver_with_failure(Ledger, "record", (2, at(9)), (3, at(1)))

    assert collect_row_counts(target.read(), "id") == make_row_counts((1,), (2,), (3,))
    assert sum(n_rows for _, n_rows in get_ledger_entries(target).elements()) == 3
    if layout.date_column:
        assert list_catalog_partitions(target.table) == {
            "day=2024-03-01",
            "day=2024-03-09",
        }


@pytest.mark.parametrize(
    "layout", [Layout(), Layout.by_load_date("day")], ids=["whole", "by_day"]
)
def test_batch_interrupted_during_write_is_appended_once(warehouse, tmp_path, layout):
    target = warehouse.target("crm.visits", "ods.visits", layout)
    harness = make_append_harness(target, tmp_path)

    def fail_during_append(table, df):
        write_uncommitted_rows(table, df.filter("id = 1"))
        raise OSError("lost")

    with mock.patch.object(Table, "append", fail_during_append), pytest.raises(
        StreamingQueryException
    ):
        harness.deliver((1, at(9)), (2, at(1)))
    harness.drain()

    assert collect_row_counts(target.read(), "id") == make_row_counts((1,), (2,))


@pytest.mark.parametrize(
    "layout", [Layout(), Layout.by("city")], ids=["whole", "partitioned"]
)
def test_late_and_replayed_changes_do_not_overwrite_newer_state(
    spark, warehouse, tmp_path, layout
):
    target = warehouse.target("crm.people", "ods.people", layout)
    load(
        target,
        make_df(spark, "id int, city string", (1, "a"), (2, "a"), (3, "a")),
        make_march_run(1),
    )
    harness = make_merge_harness(target, tmp_path)

    def collect_target_rows():
        return collect_row_counts(target.read(), "id", "city", "last_change_id")

    deletes = [(10, "delete", 1, None), (12, "delete", 4, None)]
    harness.deliver_with_failure(Ledger, "record", *deletes, (11, "update", 2, "b"))
    assert collect_target_rows() == make_row_counts((2, "b", 11), (3, "a", None))
    assert len(collect_row_counts(target.entries(), "run_name")) == 2

    late_changes = [
        (5, "update", 1, "late"),
        (6, "delete", 2, None),
        (7, "truncate", 3, None),
    ]
    harness.deliver(*late_changes, *deletes, (13, "insert", 4, "back"))
    assert collect_target_rows() == make_row_counts(
        (2, "b", 11), (3, "a", None), (4, "back", 13)
    )


def test_replayed_update_of_an_unpartitioned_table_is_recorded(
    spark, warehouse, tmp_path
):
    target = warehouse.target("crm.people", "ods.people")
    load(target, make_df(spark, "id int, city string", (1, "a")), make_march_run(1))
    harness = make_merge_harness(target, tmp_path)

    harness.deliver_with_failure(Ledger, "record", (1, "insert", 2, "b"))

    assert get_ledger_entries(target) == make_row_counts(("null", 1), ("null", 2))


def test_manifest_updates_after_each_batch_without_double_counting(
    spark, warehouse, tmp_path
):
    table = warehouse.table("ods.manifest")
    metrics = arrival_metrics("sent", "seen")
    harness = FileStreamHarness(
        spark,
        tmp_path,
        "city string, sent timestamp_ntz, seen timestamp_ntz",
        lambda stream_df, checkpoint: start_manifest(
            table, stream_df, ["city"], metrics, checkpoint
        ),
    )

    def collect_manifest_rows():
        return collect_row_counts(
            table.read(), "city", "n_rows", "n_late_rows", "last_seen"
        )

    harness.deliver(("a", at(5), at(5)), (None, None, at(5)), ("calm", None, None))
    assert collect_manifest_rows() == make_row_counts(
        ("a", 1, 0, at(5)), (None, 1, 0, at(5)), ("calm", 1, 0, None)
    )
    files_before = list_data_files(table)

    rows = ("a", at(1), at(2)), ("", at(7), at(6))
    harness.deliver_with_failure(ScratchDir, "__exit__", *rows)
    assert collect_manifest_rows() == make_row_counts(
        ("a", 2, 1, at(5)), (None, 2, 0, at(6)), ("calm", 1, 0, None)
    )
    assert [
        name.partition("/")[0] for name in files_before & list_data_files(table)
    ] == ["city=calm"]


def test_small_batch_touches_only_its_bucket_and_positions_are_compacted(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(positions, "APPENDS_PER_COMPACTION", 2)
    target = warehouse.target(
        "crm.people", "ods.people", Layout.by_key_bucket(["id"], 4)
    )
    load(
        target,
        make_df(spark, "id int, city string", *((n, "a") for n in range(40))),
        make_march_run(1),
    )
    [bucket] = target.read().filter("id = 7").select("key_bucket_4").first()
    other_bucket_files = {
        name for name in list_data_files(target.table) if f"={bucket}/" not in name
    }
    for name in other_bucket_files:
        # Deliberately corrupt the file so the merge fails if it reads any other bucket.
        (get_table_path(target.table) / name).write_bytes(b"not parquet")
    harness = make_merge_harness(target, tmp_path)

    harness.deliver((1, "update", 7, "b"))
    harness.deliver((3, "delete", 7, None))
    harness.deliver((2, "update", 7, "late"))

    assert other_bucket_files < list_data_files(target.table)
    assert target.read().filter(f"key_bucket_4 = {bucket} AND id = 7").isEmpty()
    assert collect_row_counts(
        target.table.companion("positions").read()
    ) == make_row_counts((7, 3, bucket))


def test_ledger_compacts_completed_batches_into_one_partition(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_FOLD", 2)
    target = warehouse.target("crm.visits", "ods.visits")
    harness = make_append_harness(target, tmp_path)

    harness.deliver((1, at(1)))
    harness.deliver((2, at(1)), (3, at(1)))
    harness.deliver_with_failure(Table, "drop_partitions", (4, at(1)))

    assert get_ledger_entries(target) == make_row_counts(
        ("null", 1), ("null", 2), ("null", 1)
    )
    assert len(list_catalog_partitions(warehouse.ledger.table)) == 2
