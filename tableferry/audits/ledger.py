"""Ledger audits. They accept any DataFrame with columns `mysqltable, hivetable, hivepartition`."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    when,
    zeroifnull,
)

from tableferry.functions.partitions import DEFAULT_PARTITION, UNPARTITIONED, unescape
from tableferry.functions.text import DAY_PATTERN, ascii_lower, qualified_table_name

# Matches one name='value' item directly after the previous match. Values are not escaped, so a
# value ends at the first quote followed by another item or by the end of the string.
_PARTITION_ITEM_PATTERN = r"(?s)\G(?:, )?(\w+='.*?')(?=\z|, \w+=')"


def parse_partitions(ledger: DataFrame) -> DataFrame:
    """Parse each target's distinct partition specs into one row per column-value pair.

    Unpartitioned loads and unparseable specs produce a single row at level 0, with `status` set to
    `unpartitioned` or `malformed` respectively.
    """
    spec, item = col("hivepartition"), col("item")
    items = regexp_extract_all(spec, lit(_PARTITION_ITEM_PATTERN), 1)
    valid_items = when(array_join("items", ", ") == spec, col("items"))
    column_name = substring_index(item, "=", 1)
    status = when(item.isNotNull(), "ok").when(spec == UNPARTITIONED, "unpartitioned")
    return (
        ledger.select("hivetable", spec)
        .distinct()
        .withColumn("items", items)
        .select("hivetable", spec, posexplode_outer(valid_items).alias("index", "item"))
        .select(
            "hivetable",
            spec,
            zeroifnull(col("index") + 1).alias("partition_level"),
            status.otherwise("malformed").alias("status"),
            column_name.alias("column_name"),
            regexp_extract(item, r"(?s)='(.*)'", 1).alias("column_value"),
        )
    )


def summarize_targets(ledger: DataFrame, date_column: str) -> DataFrame:
    """Summarize the load history of each target.

    Reports entry, source and partition counts, the maximum writes to one partition, and the latest
    load date. Distinct counts use two-stage aggregation to avoid skew from a dominant target.
    """
    partition_stats = (
        ledger.groupBy("hivetable", "hivepartition")
        .agg(count("*").alias("n_writes"))
        .groupBy("hivetable")
        .agg(
            F.sum("n_writes").alias("n_entries"),
            count_if(col("hivepartition") != UNPARTITIONED).alias("n_partitions"),
            F.max("n_writes").alias("max_writes"),
            F.max(extract_load_date(date_column)).alias("last_load_date"),
        )
    )
    source_stats = ledger.groupBy("hivetable").agg(
        count_distinct("mysqltable").alias("n_sources")
    )
    return partition_stats.join(source_stats, "hivetable").select(
        "hivetable",
        "n_entries",
        "n_sources",
        "n_partitions",
        "max_writes",
        "last_load_date",
    )


def find_load_gaps(ledger: DataFrame, date_column: str, today: date) -> DataFrame:
    """Find date ranges with no load between each daily target's first load and `today`.

    Each window partition holds only one target's distinct load dates, so at most one row per day.
    """
    next_load = lead("day").over(Window.partitionBy("hivetable").orderBy("day"))
    return (
        ledger.select("hivetable", extract_load_date(date_column).alias("day"))
        .filter(col("day") <= today)
        .distinct()
        .select(
            "hivetable",
            date_add("day", 1).alias("gap_start"),
            coalesce(date_sub(next_load, 1), lit(today)).alias("gap_end"),
        )
        .filter("gap_start <= gap_end")
        .withColumns(
            {
                "n_days": datediff("gap_end", "gap_start") + 1,
                "stalled": col("gap_end") == today,
            }
        )
    )


def compare_with_catalog(ledger: DataFrame, catalog_partitions: DataFrame) -> DataFrame:
    """Reconcile ledger and catalog partitions as `both`, `ledger_only` or `catalog_only`.

    Target names are case-insensitive, as in the catalog. The default partition is normalized to an
    empty string because ledgers have used both representations.
    """

    def normalize(
        df: DataFrame, target: Column, spec: Column, in_ledger: bool
    ) -> DataFrame:
        return df.select(
            ascii_lower(target).alias("hivetable"),
            replace(spec, lit(DEFAULT_PARTITION)).alias("hivepartition"),
            lit(in_ledger).alias("in_ledger"),
        )

    left_quoted = replace("partition_name", lit("="), lit("='"))
    ledger_spec = unescape(concat(replace(left_quoted, lit("/"), lit("', ")), lit("'")))
    catalog_df = normalize(
        catalog_partitions,
        qualified_table_name("hv_dbase", "hv_table"),
        ledger_spec,
        False,
    )
    partitioned_df = ledger.filter(col("hivepartition") != UNPARTITIONED)
    ledger_df = normalize(partitioned_df, col("hivetable"), col("hivepartition"), True)
    status = (
        when(bool_and("in_ledger"), "ledger_only")
        .when(bool_or("in_ledger"), "both")
        .otherwise("catalog_only")
    )
    return (
        ledger_df.union(catalog_df)
        .groupBy("hivetable", "hivepartition")
        .agg(status.alias("status"), count_if("in_ledger").alias("n_ledger_rows"))
    )


def extract_load_date(date_column: str) -> Column:
    """Parse the leading `date_column` value of `hivepartition`; null if absent or not a date."""
    pattern = f"^{re.escape(date_column)}='({DAY_PATTERN})'"
    return regexp_extract("hivepartition", pattern, 1).try_cast("date")
