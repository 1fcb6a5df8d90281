"""Streaming CDC merges into a loaded table, tolerating late and duplicate changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.catalog.warehouse import Target
from tableferry.functions.sql import column
from tableferry.operators.load import prepare_target
from tableferry.operators.merge import ChangeLogSpec, merge_log
from tableferry.operators.rebuild import recover_rebuild
from tableferry.streaming.batches import start_recorded_batches

# Target column holding the log position of each row's latest change; null for batch-loaded rows.
LAST_CHANGE = "last_change_id"


def start_merging(
    target: Target,
    stream_df: DataFrame,
    log_spec: ChangeLogSpec,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge `stream_df` into an existing target, adding the `LAST_CHANGE` column.

    Each micro-batch is applied with `merge_log`. Per-key state is therefore stored in the warehouse
    rather than in executor memory, and batches may arrive out of order. Use the `by_key_bucket`
    layout for large targets so that each batch reads and rewrites only the affected buckets.
    """
    recover_rebuild(target.table)
    changes_df = stream_df.withColumn(LAST_CHANGE, column(log_spec.position))
    prepare_target(
        target,
        target.read().drop(LAST_CHANGE).schema.add(changes_df.schema[LAST_CHANGE]),
    )
    return start_recorded_batches(
        target,
        changes_df,
        lambda batch_df, run: merge_log(target, batch_df, log_spec, run),
        checkpoint,
        interval,
    )
