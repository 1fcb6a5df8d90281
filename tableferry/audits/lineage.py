"""Table lineage: group the sources and targets linked by past loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, split, when

from tableferry.functions.text import ascii_lower
from tableferry.operators.components import connected_components
from tableferry.operators.groups import with_group_totals


def find_connected_tables(ledger: DataFrame) -> DataFrame:
    """Group tables into the connected components of the source-to-target lineage graph.

    Returns:
        One row per table with its `side` and `table_name`, the group's alphabetically first source
        as `group_name`, and the group's `n_sources` and `n_targets`.
    """
    # The prefix distinguishes a source from a target with the same name.
    edges = ledger.select(
        concat(lit("source:"), "mysqltable").alias("a"),
        concat(lit("target:"), ascii_lower("hivetable")).alias("b"),
    )
    node_parts = split("node", ":", 2)
    tables = connected_components(edges).select(
        "*", node_parts[0].alias("side"), node_parts[1].alias("table_name")
    )
    is_source = col("side") == "source"
    aggregates = {
        "group_name": (F.min, when(is_source, col("table_name"))),
        "n_sources": (F.sum, is_source.cast("long")),
        "n_targets": (F.sum, (~is_source).cast("long")),
    }
    groups = with_group_totals(tables, ["component"], "node", aggregates)
    return groups.select("side", "table_name", *aggregates)
