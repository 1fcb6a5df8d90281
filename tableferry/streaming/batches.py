"""Helpers for file stream sources and `foreachBatch` processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry.catalog.warehouse import Target
from tableferry.plans.spec import Run

# Number of consecutive batches whose ledger rows are compacted into one catalog partition.
BATCHES_PER_FOLD = 1000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_batches(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Run], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its run. A replayed batch gets the same run.

    Args:
        checkpoint: The checkpoint directory, on shared storage.
        interval: The trigger interval, such as `1 minute`. With `None`, the query processes all
            available data and then stops.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so run names stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Run(None, f"{query_id}-{batch_id}"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_recorded_batches(
    target: Target,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Run], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Like `start_batches`, for a handler that records each batch in the target's ledger.

    Only the latest batch can be replayed, so earlier ones do not need their own ledger partitions.
    They are compacted periodically to keep the catalog from growing by one partition per trigger.
    """

    def compact_and_handle(batch_df: DataFrame, run: Run) -> None:
        query_id, _, batch_id = run.name.rpartition("-")
        completed_ids = range(int(batch_id) - BATCHES_PER_FOLD, int(batch_id))
        if completed_ids.start >= 0 and completed_ids.start % BATCHES_PER_FOLD == 0:
            names = [f"{query_id}-{completed_id}" for completed_id in completed_ids]
            target.ledger.fold(
                target.route, names, Run(None, f"{names[0]}-to-{completed_ids[-1]}")
            )
        handler(batch_df, run)

    return start_batches(stream_df, compact_and_handle, checkpoint, interval)
