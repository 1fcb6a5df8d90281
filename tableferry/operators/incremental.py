"""Loads that bring over only what is new in a source, instead of a full snapshot."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit
from pyspark.sql.types import TimestampType

from tableferry.catalog.properties import (
    APPEND_MARK,
    LAST_RUN_NO,
    STORED_RUN,
    UNFINISHED,
    UPSERT_MARK,
)
from tableferry.catalog.warehouse import Target
from tableferry.errors import LayoutError
from tableferry.functions.sql import column
from tableferry.operators.arrange import repartition_for_write, conform_to_schema
from tableferry.operators.compare import diff_snapshots, reconcile
from tableferry.operators.load import prepare_target
from tableferry.operators.manifest import build_manifest
from tableferry.operators.merge import DELETED, merge
from tableferry.operators.rewrite import is_finished, rewrite_partitions
from tableferry.operators.selection import PartitionGroup, map_partition_groups
from tableferry.plans.spec import Run
from tableferry.scratch import ScratchDir

# The column in which `append_new_rows` notes the run that copied each row.
RUN_NO = "run_no"


def append_new_rows(
    target: Target, source: DataFrame, key: Sequence[str], stored_at: str, run: Run
) -> None:
    """Append the rows of an insert-only source that no earlier run has copied.

    The target remembers the greatest `stored_at` that it holds. A run reads the source from that
    mark on, the mark included, and leaves out keys that are already there. Rows that tie with the
    mark are thus neither lost nor repeated, and neither are the rows of a run that stopped halfway.
    Of the target, only the partitions that those rows fall into are read.

    Args:
        key: The columns that identify a source row.
        stored_at: A column that is never null and never lower than in earlier rows.
    """
    table = target.table
    columns = target.layout.partition_columns
    progress = prepare_target(
        target, source.withColumn(RUN_NO, lit(0)).schema
    ).properties
    run_no = int(progress.get(LAST_RUN_NO, 0))
    mark = json.loads(progress.get(APPEND_MARK) or "null")
    if target.is_recorded(run):
        return
    if progress.get(STORED_RUN) == target.stamp(run):
        target.record(build_manifest(_read_run_rows(target, run_no), columns), run)
        return
    if progress.get(STORED_RUN) == UNFINISHED:
        table.recover_append()
    table.set_properties({STORED_RUN: UNFINISHED})

    run_no += 1
    recent = _at_or_after_watermark(source, stored_at, mark)
    with ScratchDir(source.sparkSession) as scratch:
        latest = F.max(column(stored_at)).alias("_latest")
        touched = scratch.store(build_manifest(source.filter(recent), columns, latest))
        mark = get_high_watermark(touched, "_latest") or mark
        # Rows that the source has gained since it was counted are left to the next run.
        due = source.filter(recent & ~_after_watermark(source, stored_at, mark))

        def append(group: PartitionGroup) -> DataFrame:
            # Once stored these keys have a known size, so if they are few the join has no shuffle.
            known = group.select(table.read()).filter(recent).select(*map(column, key))
            new = group.select(due).join(scratch.store(known), list(key), "left_anti")
            new = new.withColumn(RUN_NO, lit(run_no))
            table.append(
                repartition_for_write(
                    new, columns, target.policy.max_files, group.select(touched)
                )
            )
            return build_manifest(group.select(_read_run_rows(target, run_no)), columns)

        copied = map_partition_groups(scratch, touched, columns, append)
        table.set_properties(
            {
                LAST_RUN_NO: str(run_no),
                APPEND_MARK: json.dumps(mark),
                STORED_RUN: target.stamp(run),
            }
        )
        target.record(copied, run)


def refresh_partitions(
    target: Target,
    source: DataFrame,
    arrivals: DataFrame,
    run: Run,
    day_of: Mapping[str, str] | None = None,
) -> None:
    """Replace each partition that a row of `arrivals` falls into with all its rows in `source`.

    The source is asked for those partitions only.

    Args:
        day_of: See `PartitionGroup.select`.
    """
    source, columns = (
        _prepare_partitioned_load(target, source),
        target.layout.partition_columns,
    )
    if target.is_recorded(run):
        return

    def refresh(group: PartitionGroup) -> DataFrame:
        rows = repartition_for_write(
            group.select(source, day_of), columns, target.policy.max_files
        )
        target.table.overwrite_partitions(rows)
        return build_manifest(group.select(target.read()), columns)

    with ScratchDir(source.sparkSession) as scratch:
        target.record(
            map_partition_groups(
                scratch, build_manifest(arrivals, columns), columns, refresh
            ),
            run,
        )


def reload_differences(target: Target, snapshot: DataFrame, run: Run) -> None:
    """Make a partitioned target equal to a full snapshot, rewriting only partitions that differ.

    The snapshot is read twice, so put a source that is being written to through `Scratch.store`.
    """
    snapshot = _prepare_partitioned_load(target, snapshot)
    if is_finished(target, run):
        return
    compared = reconcile(snapshot, target.read(), target.layout.partition_columns)
    touched = compared.filter("NOT in_sync").withColumnRenamed("n_source", "n_rows")
    rewrite_partitions(target, snapshot, touched, run)


def upsert_modified(
    target: Target, source: DataFrame, key: Sequence[str], modified_at: str, run: Run
) -> None:
    """Upsert the source rows that are not provably older than the newest row in the target.

    Deletions, and changes that kept an old `modified_at`, go unseen until the next full load. An
    upsert that stops halfway may have stored the newest rows only, so the next reuses its mark.
    """
    mark = prepare_target(target, source.schema).properties.get(UPSERT_MARK)
    if is_finished(target, run):
        return
    if not mark:
        mark = json.dumps(
            get_high_watermark(target.table.read_for_rewrite(), modified_at)
        )
        target.table.set_properties({UPSERT_MARK: mark})
    batch = _filter_modified_since(source, modified_at, json.loads(mark))
    merge(target, batch.withColumn(DELETED, lit(False)), key, run)
    target.table.set_properties({UPSERT_MARK: ""})


def find_changes_missed_by_upsert(
    stored: DataFrame, source: DataFrame, key: Sequence[str], modified_at: str
) -> DataFrame:
    """The rows of `diff_snapshots` that `upsert_modified` would not bring over.

    A source with many of them cannot be trusted to upserts, and needs full loads or a change log.
    """
    batch = _filter_modified_since(
        source, modified_at, get_high_watermark(stored, modified_at)
    )
    return diff_snapshots(stored, source, key).join(batch, list(key), "left_anti")


def get_high_watermark(rows: DataFrame, name: str) -> str | None:
    """The greatest value of a column, as text that means the same in every time zone."""
    greatest = F.max(column(name))
    if isinstance(rows.schema[name].dataType, TimestampType):
        greatest = date_format(greatest, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return rows.agg(greatest.cast("string")).first()[0]


def _read_run_rows(target: Target, run_no: int) -> DataFrame:
    return target.read().filter(col(RUN_NO) == run_no)


def _prepare_partitioned_load(target: Target, source: DataFrame) -> DataFrame:
    """Prepare the target for `source`, and return that in the target's schema."""
    if not target.layout.partition_columns:
        raise LayoutError(
            f"{target.name} has no partitions to replace; reload it instead"
        )
    return conform_to_schema(source, prepare_target(target, source.schema).schema)


def _filter_modified_since(source: DataFrame, name: str, mark: str | None) -> DataFrame:
    return source.filter(
        _at_or_after_watermark(source, name, mark) | column(name).isNull()
    )


def _at_or_after_watermark(source: DataFrame, name: str, mark: str | None) -> Column:
    """A plain comparison with the mark, so that databases and Parquet scans can skip old rows."""
    return (
        lit(True)
        if mark is None
        else column(name) >= _watermark_literal(source, name, mark)
    )


def _after_watermark(source: DataFrame, name: str, mark: str | None) -> Column:
    return (
        lit(True)
        if mark is None
        else column(name) > _watermark_literal(source, name, mark)
    )


def _watermark_literal(source: DataFrame, name: str, mark: str) -> Column:
    return lit(mark).cast(source.schema[name].dataType)
