"""Streaming appends to a catalog table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.catalog.properties import STARTED_BATCH
from tableferry.catalog.warehouse import Target
from tableferry.functions.sql import column
from tableferry.operators.arrange import repartition_for_write
from tableferry.operators.load import prepare_target, with_key_bucket
from tableferry.operators.manifest import build_manifest
from tableferry.operators.selection import PartitionGroup, map_partition_groups
from tableferry.plans.spec import Run
from tableferry.scratch import ScratchDir
from tableferry.streaming.batches import start_recorded_batches


def start_appending(
    target: Target,
    stream_df: DataFrame,
    key: Sequence[str],
    ingest_time_column: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append `stream_df` to the target and record each micro-batch's partitions in the ledger.

    There is no watermark, so late rows are always written to their partition.

    Args:
        key: The columns that uniquely identify a source row.
        ingest_time_column: The column to derive the load date from, if the layout has one. Using
            processing time could assign a replayed batch to a different date.
    """
    if target.layout.date_column:
        load_date = column(ingest_time_column).cast("date").cast("string")
        stream_df = stream_df.withColumn(target.layout.date_column, load_date)
    stream_df = with_key_bucket(stream_df, target.layout)
    prepare_target(target, stream_df.schema)

    def append(batch_df: DataFrame, run: Run) -> None:
        append_batch(target, batch_df, key, run)

    return start_recorded_batches(target, stream_df, append, checkpoint, interval)


def append_batch(
    target: Target, batch_df: DataFrame, key: Sequence[str], run: Run
) -> None:
    """Append a micro-batch exactly once.

    A batch is deduplicated against existing keys only if an earlier attempt had started writing,
    and only within its own partitions. A first attempt reads no data from the table.
    """
    if target.is_recorded(run):
        return
    table = target.table
    columns = target.layout.partition_columns

    def read_existing_keys(group: PartitionGroup) -> DataFrame:
        return group.select(table.read()).select(*map(column, key))

    with ScratchDir(table.spark) as scratch:
        manifest_df = scratch.store(build_manifest(batch_df, columns))
        if table.describe().properties.get(STARTED_BATCH) == run.name:
            table.recover_append()
            existing_keys_df = map_partition_groups(
                scratch, manifest_df, columns, read_existing_keys
            )
            batch_df = batch_df.join(existing_keys_df, list(key), "left_anti")
        table.set_properties({STARTED_BATCH: run.name})
        table.append(
            repartition_for_write(
                batch_df, columns, target.policy.max_files, manifest_df
            )
        )
        target.record(manifest_df, run)
