"""Loads driven by the control table, for a single named source or a nightly batch."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from tableferry.catalog.warehouse import Target, Warehouse
from tableferry.concurrency import map_concurrently
from tableferry.errors import ControlError, LayoutError
from tableferry.functions.partitions import UNPARTITIONED
from tableferry.operators.load import recover_and_describe, load
from tableferry.plans.control import ControlRow, find_control_rows
from tableferry.plans.spec import Policy, Run

log = logging.getLogger(__name__)

# Returns the full source table for a control row, or a context manager that yields it.
SourceReader = Callable[[ControlRow], DataFrame | AbstractContextManager[DataFrame]]

_OUTCOME_SCHEMA = pa.schema(
    dict.fromkeys(("msl_table", "status", "hivetable", "route"), pa.string())
)


class LoadStatus(StrEnum):
    """The outcome of loading a single source."""

    LOADED = "loaded"
    NO_CONTROL = "no_control"
    INVALID = "invalid"
    FAILED = "failed"


def load_source(
    warehouse: Warehouse,
    control_df: DataFrame,
    source_name: str,
    read_source: SourceReader,
    run: Run,
    policy: Policy = Policy(),
) -> Target:
    """Load a source table as configured by its control row, and return its target.

    Raises:
        LoadError: The control row is missing or invalid. Nothing has been written.
    """
    control_rows = find_control_rows(control_df, [source_name])
    if not control_rows:
        raise ControlError(f"no control row names the source {source_name!r}")
    return _load_control_row(warehouse, control_rows[0], read_source, run, policy)


def load_sources(
    warehouse: Warehouse,
    control_df: DataFrame,
    source_names: Sequence[str],
    read_source: SourceReader,
    run: Run,
    policy: Policy = Policy(),
    max_workers: int = 4,
) -> DataFrame:
    """Load sources, up to `max_workers` at a time. Failures are logged and do not stop other loads.

    A failed initial load leaves no table, even if only the ledger write failed. Retrying with the
    same `run` loads only the sources that have not completed.

    Returns:
        One row per source name with `msl_table` and `status`, plus `hivetable`, `n_rows` and
        `n_partitions` for loaded sources.
    """

    def try_load(row: ControlRow) -> dict[str, str]:
        try:
            target = _load_control_row(warehouse, row, read_source, run, policy)
        except (ControlError, LayoutError) as error:
            log.error("source %r is misconfigured: %s", row.source_table, error)
            return {"status": LoadStatus.INVALID}
        except Exception:
            log.exception("source %r failed", row.source_table)
            return {"status": LoadStatus.FAILED}
        return {
            "status": LoadStatus.LOADED,
            "hivetable": target.name,
            "route": target.route,
        }

    def load_sequentially(rows: list[ControlRow]) -> dict[str, dict[str, str]]:
        return {row.source_table: try_load(row) for row in rows}

    # Sources that share a target must not write to it concurrently.
    rows_by_target = defaultdict(list)
    for row in find_control_rows(control_df, source_names):
        rows_by_target[row.target.lower()].append(row)

    outcomes = {name: {"status": LoadStatus.NO_CONTROL} for name in source_names}
    for target_outcomes in map_concurrently(
        warehouse.spark, load_sequentially, rows_by_target.values(), max_workers
    ):
        outcomes.update(target_outcomes)
    return _build_load_report(warehouse, outcomes, run)


def _load_control_row(
    warehouse: Warehouse,
    row: ControlRow,
    read_source: SourceReader,
    run: Run,
    policy: Policy,
) -> Target:
    row.check()
    target = warehouse.target(row.source, row.target, row.layout, policy)
    if target.is_recorded(run):
        return target
    is_initial_load = recover_and_describe(target.table) is None
    source = read_source(row)
    with (
        nullcontext(source) if isinstance(source, DataFrame) else source
    ) as snapshot_df:
        try:
            action = load(target, snapshot_df, run)
        except Exception:
            if is_initial_load:
                target.table.drop()
            raise
    log.info("%s to %s: %s", target.source, target.name, action)
    return target


def _build_load_report(
    warehouse: Warehouse, outcomes: dict[str, dict[str, str]], run: Run
) -> DataFrame:
    rows = [{"msl_table": name, **outcome} for name, outcome in outcomes.items()]
    totals_df = (
        warehouse.ledger.read(run)
        .groupBy("route")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_if(col("hivepartition") != UNPARTITIONED).alias("n_partitions"),
        )
    )
    is_loaded = col("status") == LoadStatus.LOADED.value
    count_cols = [
        when(is_loaded, zeroifnull(name)).alias(name)
        for name in ("n_rows", "n_partitions")
    ]
    return (
        warehouse.spark.createDataFrame(pa.Table.from_pylist(rows, _OUTCOME_SCHEMA))
        .join(totals_df, "route", "left")
        .select("msl_table", "status", "hivetable", *count_cols)
    )
