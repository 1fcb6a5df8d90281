"""An incrementally updated partition manifest for a stream of source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from tableferry.catalog.table import Table
from tableferry.functions.partitions import partition_key
from tableferry.functions.sql import column
from tableferry.operators.arrange import repartition_for_write
from tableferry.operators.load import recover_and_describe
from tableferry.operators.manifest import build_manifest
from tableferry.operators.selection import iter_partition_groups
from tableferry.scratch import ScratchDir
from tableferry.streaming.batches import start_batches


def start_manifest(
    table: Table,
    stream_df: DataFrame,
    columns: Sequence[str],
    metrics: Sequence[Column],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `build_manifest` result for all rows of `stream_df` in `table`.

    The running totals are checkpointed streaming state with one entry per partition, and late rows
    are never dropped. Each micro-batch emits the updated totals of the affected partitions, so
    replays are idempotent. `table` is partitioned by the first of `columns`, whose default
    partition is read back as null. Only the partitions present in a batch are rewritten.
    """
    totals_df = build_manifest(stream_df, columns, *metrics)
    if recover_and_describe(table) is None:
        table.create(totals_df.schema, columns[:1])
    return start_batches(
        totals_df,
        lambda batch_df, _: _upsert_totals(table, batch_df, columns),
        checkpoint,
        interval,
        "update",
    )


def arrival_metrics(event_time_column: str, ingest_time_column: str) -> list[Column]:
    """Return aggregates for `n_late_rows` (ingested after the event date) and max ingest time."""
    is_late = column(ingest_time_column).cast("date") > column(event_time_column).cast(
        "date"
    )
    return [
        count_if(is_late).alias("n_late_rows"),
        F.max(column(ingest_time_column)).alias(f"last_{ingest_time_column}"),
    ]


def _upsert_totals(table: Table, totals_df: DataFrame, columns: Sequence[str]) -> None:
    partition_columns = columns[:1]
    join_key = partition_key(columns).alias("_key")
    with ScratchDir(table.spark) as scratch:
        totals_df = scratch.store(totals_df)
        for group in iter_partition_groups(
            build_manifest(totals_df, partition_columns), partition_columns
        ):
            existing_df, updates_df = group.select(
                table.read_for_rewrite()
            ), group.select(totals_df)
            unchanged_df = existing_df.select("*", join_key).join(
                updates_df.select(join_key), "_key", "left_anti"
            )
            merged_df = updates_df.unionByName(unchanged_df.drop("_key"))
            table.overwrite_partitions(
                repartition_for_write(merged_df, partition_columns, max_files=None)
            )
