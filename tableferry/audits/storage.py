"""Storage audits over a warehouse file listing with columns `file_path, size_bytes, modified_at`.

Only the listing is read. No file is opened, modified or deleted.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from tableferry.functions.files import (
    target_file_count,
    parent_folder,
    is_data_file,
    table_folder_pattern,
)
from tableferry.functions.text import (
    DAY_PATTERN,
    ascii_lower,
    qualified_table_name,
    concat_ordered_names,
)
from tableferry.plans.spec import MAX_FILES

# Two snapshots always fit a line exactly, so they are not enough to establish a trend.
MIN_DAYS_FOR_TREND = 3

# Captures a path up to and including its first Hadoop, Spark or Hive staging directory.
_STAGING_DIR_PATTERN = (
    r"(?s)^(.*?/(?:_temporary|\.spark-staging[^/]*|\.hive-staging[^/]*))/"
)


def compare_with_catalog(files: DataFrame, catalog_partitions: DataFrame) -> DataFrame:
    """Reconcile partition directories with the catalog as `ok`, `unregistered` or `no_data`."""
    storage_df = _filter_data_files(files).filter(
        substring_index("folder", "/", -1).contains("=")
    )
    catalog_df = catalog_partitions.select(
        rtrim("partition_location", lit("/")).alias("folder")
    )
    n_files = count("size_bytes")
    status = when(n_files == 0, "no_data").when(n_files == count("*"), "unregistered")
    return (
        storage_df.select("folder", "size_bytes")
        .unionByName(catalog_df, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            status.otherwise("ok").alias("status"),
            n_files.alias("n_files"),
            zeroifnull(F.sum("size_bytes")).alias("n_bytes"),
        )
    )


def find_fragmented_folders(files: DataFrame, max_files: int = MAX_FILES) -> DataFrame:
    """Find directories with more data files than their size requires or `max_files` allows."""
    return (
        _filter_data_files(files)
        .groupBy("folder")
        .agg(
            count("*").alias("n_files"),
            count_if(col("size_bytes") == 0).alias("n_empty_files"),
            F.sum("size_bytes").alias("n_bytes"),
            target_file_count(F.sum("size_bytes"), max_files).alias("wanted_files"),
            (count("*") > max_files).alias("over_limit"),
        )
        .filter("n_files > wanted_files")
    )


def find_orphan_folders(
    files: DataFrame, target_columns: DataFrame, root: str
) -> DataFrame:
    """Find table directories under `root` with no matching catalog table, and report their size."""
    join_key = array(ascii_lower("hv_dbase"), ascii_lower("hv_table")).alias("name")
    catalog_tables = (
        target_columns.select("hv_dbase", "hv_table").distinct().select(join_key)
    )
    return (
        files.groupBy(*_extract_table_names(root))
        .agg(*_usage_aggregates())
        .filter("hv_table != ''")
        .select("*", join_key)
        # An anti join would be pushed below the aggregate and shuffle the whole listing by table.
        .join(catalog_tables.withColumn("known", lit(True)), "name", "left")
        .filter(isnull("known"))
        .drop("name", "known")
    )


def find_abandoned_writes(files: DataFrame, cutoff_date: date) -> DataFrame:
    """Find staging directories of uncommitted writes last modified before `cutoff_date`.

    Readers skip these directories, so their files consume storage unnoticed.
    """
    path = col("file_path")
    return (
        files.filter(path.contains("/_temporary/") | path.contains("-staging"))
        .groupBy(regexp_extract(path, _STAGING_DIR_PATTERN, 1).alias("folder"))
        .agg(*_usage_aggregates())
        .filter(
            (col("folder") != "") & (col("last_modified").cast("date") < cutoff_date)
        )
    )


def find_misplaced_files(
    files: DataFrame, target_columns: DataFrame, root: str
) -> DataFrame:
    """Summarize data files that do not match their table's partition layout, by table and layout.

    Such files are left behind when a table directory is overwritten with a new layout, and their
    rows are invisible to the table's readers. Table names are case-insensitive, as in the catalog.
    If a name is listed in several case variants, a file only needs to match one of their layouts,
    which are reported separated by `;`.
    """
    layouts = (
        target_columns.groupBy("hv_dbase", "hv_table")
        .agg(concat_ordered_names("partition_level", "column_name").alias("levels"))
        .groupBy(
            ascii_lower(qualified_table_name("hv_dbase", "hv_table")).alias("hivetable")
        )
        .agg(sort_array(collect_set("levels")).alias("layouts"))
    )

    subpath = regexp_extract("folder", f"(?s){table_folder_pattern(root)}(.*)", 3)
    folder_columns = replace(regexp_replace(subpath, "=[^/]*", ""), lit("/"), lit(","))
    # Keep both keys non-nullable, or Spark would re-evaluate them per file just for a null check.
    group_keys = {
        "hivetable": concat_ws(".", *_extract_table_names(root)),
        "folder_columns": coalesce(folder_columns, lit("")),
    }
    return (
        _filter_data_files(files)
        .filter(col("file_path").rlike(table_folder_pattern(root)))
        .withColumns(group_keys)
        .groupBy(ascii_lower("hivetable").alias("hivetable"), "folder_columns")
        .agg(*_usage_aggregates())
        .join(layouts, "hivetable")
        .filter("NOT array_contains(layouts, folder_columns)")
        .withColumn("catalog_columns", array_join("layouts", ";"))
        .select("hivetable", "folder_columns", "catalog_columns", "n_files", "n_bytes")
    )


def forecast_sizes(
    files: DataFrame, root: str, date_column: str, forecast_date: date
) -> DataFrame:
    """Forecast each daily target's snapshot size on `forecast_date` using linear regression."""
    # Decimals keep the sums exact. Floats would lose byte-level growth in terabyte-scale sizes.
    n_days = count("*")
    y = col("n_bytes").cast("decimal(19,0)")
    # Measure days relative to the forecast date so that the intercept is the forecast.
    x = datediff("load_date", lit(forecast_date)).cast("decimal(7,0)")
    numerator = n_days * F.sum(x * y) - F.sum(x) * F.sum(y)
    slope = try_divide(
        numerator.cast("double"), n_days * F.sum(x * x) - F.sum(x) * F.sum(x)
    )
    return (
        _snapshot_sizes(files, root, date_column)
        .groupBy("hivetable")
        .agg(
            n_days.alias("n_days"),
            slope.alias("bytes_per_day"),
            ((F.sum(y) - slope * F.sum(x)) / n_days).alias("forecast_bytes"),
        )
        .filter(col("n_days") >= MIN_DAYS_FOR_TREND)
    )


def estimate_retention_impact(
    files: DataFrame, root: str, date_column: str, today: date, retention_days: int
) -> DataFrame:
    """Estimate what each daily target would lose under a retention window ending on `today`.

    A target whose loads have stalled may lose every snapshot. This is rarely intended and is
    flagged as `left_empty`.
    """
    is_expired = col("load_date") <= today - timedelta(retention_days)
    return (
        _snapshot_sizes(files, root, date_column)
        .groupBy("hivetable")
        .agg(
            count("*").alias("n_days"),
            count_if(is_expired).alias("n_expired_days"),
            F.sum(when(is_expired, col("n_bytes"))).alias("n_expired_bytes"),
            bool_and(is_expired).alias("left_empty"),
        )
        .filter("n_expired_days > 0")
    )


def _snapshot_sizes(files: DataFrame, root: str, date_column: str) -> DataFrame:
    """Return `n_bytes` per `hivetable` and `load_date` for partitions with a valid date."""
    pattern = f"{table_folder_pattern(root)}{re.escape(date_column)}=({DAY_PATTERN})/"
    load_date = regexp_extract("file_path", pattern, 3).try_cast("date")
    return (
        _filter_data_files(files)
        .groupBy(
            qualified_table_name(*_extract_table_names(root)).alias("hivetable"),
            load_date.alias("load_date"),
        )
        .agg(F.sum("size_bytes").alias("n_bytes"))
        .filter(isnotnull("load_date"))
    )


def _filter_data_files(files: DataFrame) -> DataFrame:
    path = col("file_path")
    return files.filter(is_data_file(path)).withColumn("folder", parent_folder(path))


def _usage_aggregates() -> tuple[Column, ...]:
    return (
        count("*").alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def _extract_table_names(root: str) -> tuple[Column, Column]:
    """Extract database and table names from `file_path`; both empty outside a table directory."""
    pattern = table_folder_pattern(root)
    return (
        regexp_extract("file_path", pattern, 1).alias("hv_dbase"),
        regexp_extract("file_path", pattern, 2).alias("hv_table"),
    )
