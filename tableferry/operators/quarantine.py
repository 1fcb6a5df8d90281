"""Load a partitioned target, quarantining rows with unsafe partition values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from tableferry.catalog.table import Table
from tableferry.catalog.warehouse import Target
from tableferry.functions.sql import column
from tableferry.operators.load import (
    recover_and_describe,
    load,
    store,
    with_layout_columns,
)
from tableferry.plans.spec import Run

REASON = "quarantine_reason"


def rejection_reason(columns: Sequence[str]) -> Column:
    """Return the reason a row's partition values are invalid, or null if they are valid.

    Null and empty values share a partition directory and are both read back as null, and a quote
    makes the ledger's unescaped text ambiguous. The outermost invalid column determines the reason.
    """
    partition_values = [column(name).cast("string") for name in columns]
    reasons = [
        when(value.isNull(), "null_value")
        .when(value == "", "empty_value")
        .when(value.contains("'"), "quote")
        for value in partition_values
    ]
    return coalesce(*reasons, lit(None).cast("string"))


def load_or_quarantine(
    target: Target, snapshot: DataFrame, quarantine: Table, run: Run
) -> None:
    """Load the valid rows of `snapshot` and write the rest to `quarantine` with a rejection reason.

    The quarantine table is partitioned by reason, so the rejected values are preserved exactly.
    It uses the target's load date and history policy, but is not recorded in the ledger.

    The snapshot is read once per table, so materialize it with `ScratchDir.store` first if the
    source receives concurrent writes.
    """
    target.layout.check(snapshot.columns)
    if target.is_recorded(run):
        return
    reason = rejection_reason(target.layout.columns)
    quarantine_target = replace(
        target, table=quarantine, layout=replace(target.layout, columns=(REASON,))
    )
    rejected_df = snapshot.filter(reason.isNotNull()).withColumn(REASON, reason)
    rejected_df = with_layout_columns(rejected_df, quarantine_target.layout, run)
    store(quarantine_target, recover_and_describe(quarantine), rejected_df, [run.day])
    load(target, snapshot.filter(reason.isNull()), run)
