"""Snapshot history, point-in-time read, retention and SCD Type 2 jobs for daily domain extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tableferry.catalog.warehouse import Target
from tableferry.jobs.school import (
    TODAY,
    read_domain_extracts,
    create_domain_history_target,
    get_latest_extract_date,
    create_run,
)
from tableferry.jobs.sql_parts import partition_sql
from tableferry.operators.backfill import backfill
from tableferry.operators.history import (
    change_layout,
    expire_partitions,
    compare_extract_volumes,
    build_scd2_history,
    snapshot_as_of,
)
from tableferry.operators.load import load
from tableferry.operators.manifest import build_manifest
from tableferry.plans.spec import MAX_FILES, Layout, Run
from tableferry.scratch import materialize

# A change in any of these columns creates a new version. `update_time` is not reliably maintained.
TRACKED_COLUMNS = (
    "student_id",
    "domain_name",
    "tier",
    "enabled",
    "quota_gb",
    "settings",
)


def daily_snapshot_history(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load all daily extracts into one table, using each extract date as the run date.

    Earlier dates are backfilled in one scan of the archive; the latest uses the daily load.
    """
    target = create_domain_history_target(spark, max_files=max_files)
    extracts_df = read_domain_extracts(spark, data_dir)
    date_col = col("extract_date")
    latest_date = get_latest_extract_date(extracts_df) or TODAY
    backfill(
        target, extracts_df.filter(date_col < latest_date), "extract_date", "backfill"
    )
    load(
        target,
        extracts_df.filter(date_col == latest_date).drop(date_col),
        Run(latest_date),
    )
    return target.read()


DOMAIN_HISTORY_SQL = """
SELECT * EXCLUDE (extract_date), extract_date::VARCHAR AS load_date FROM domain_config_daily
"""


def read_snapshot_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 23)
) -> DataFrame:
    """Read the latest domain snapshot on or before `day`, even if that day's load was missed."""
    target = _create_history_target(read_domain_extracts(spark, data_dir))
    return snapshot_as_of(target.table, "load_date", day)


DOMAINS_AS_OF_SQL = f"""
{DOMAIN_HISTORY_SQL}
WHERE extract_date = (
    SELECT max(extract_date) FROM domain_config_daily WHERE extract_date <= DATE '2024-02-23'
)
"""


def expire_load_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY, keep_days: int = 7
) -> DataFrame:
    """Drop expired load dates and return each date's partition and row counts before and after."""
    target = _create_history_target(read_domain_extracts(spark, data_dir), "tier")
    before_df = materialize(_count_by_load_date(target)).alias("before")
    expire_partitions(target.table, "load_date", today, keep_days)
    return before_df.join(
        _count_by_load_date(target).alias("after"), "load_date", "left"
    ).select(
        "load_date",
        *(
            zeroifnull(f"{phase}.{metric}").alias(f"{metric}_{phase}")
            for metric in ("n_partitions", "n_rows")
            for phase in ("before", "after")
        ),
    )


DAY_SIZES_ACROSS_EXPIRY_SQL = f"""
SELECT extract_date::VARCHAR AS load_date,
    count(DISTINCT {partition_sql("tier")}) AS n_partitions_before,
    if(extract_date < DATE '2024-02-24', 0, n_partitions_before) AS n_partitions_after,
    count(*) AS n_rows_before,
    if(extract_date < DATE '2024-02-24', 0, n_rows_before) AS n_rows_after
FROM domain_config_daily
GROUP BY extract_date
"""


def change_partition_layout(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Add `tier` as a partition column by rewriting the history table's existing rows."""
    extracts_df = read_domain_extracts(spark, data_dir)
    layout = Layout.by_load_date("load_date", "tier")
    target = change_layout(
        _create_history_target(extracts_df, max_files=max_files), layout, create_run(1)
    )
    return target.read().select(*extracts_df.drop("extract_date").columns, "load_date")


DOMAIN_HISTORY_BY_TIER_SQL = f"""
SELECT * REPLACE (nullif(tier, '') AS tier) FROM ({DOMAIN_HISTORY_SQL})
"""


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per domain version and its validity date range."""
    extracts_df = read_domain_extracts(spark, data_dir)
    return build_scd2_history(
        extracts_df, ["config_id"], "extract_date", TRACKED_COLUMNS
    )


DOMAIN_VERSIONS_SQL = f"""
WITH days AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS day_no
    FROM (SELECT DISTINCT extract_date FROM domain_config_daily)
), islands AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY config_id, {", ".join(TRACKED_COLUMNS)} ORDER BY day_no) AS island
    FROM domain_config_daily JOIN days USING (extract_date)
), versions AS (
    SELECT config_id, island, {", ".join(TRACKED_COLUMNS)},
        min(extract_date) AS valid_from, max(day_no) + 1 AS day_no
    FROM islands
    GROUP BY ALL
)
SELECT config_id, valid_from, extract_date AS valid_to, {", ".join(TRACKED_COLUMNS)}
FROM versions LEFT JOIN days USING (day_no)
"""


def extract_volume_check(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Flag extracts whose row count dropped enough that loading them would likely lose data."""
    extracts_df = read_domain_extracts(spark, data_dir)
    return compare_extract_volumes(
        extracts_df, ["config_id"], "extract_date", min_share
    )


EXTRACT_VOLUMES_SQL = """
WITH days AS (
    SELECT extract_date, count(*) AS n_rows, list(config_id) AS ids,
        lag(extract_date) OVER by_day AS previous_date, lag(list(config_id)) OVER by_day AS old_ids
    FROM domain_config_daily
    GROUP BY extract_date
    WINDOW by_day AS (ORDER BY extract_date)
)
SELECT extract_date, n_rows, previous_date,
    list_unique(list_concat(ids, old_ids))::BIGINT - len(old_ids) AS n_added,
    n_added + len(old_ids) - n_rows AS n_removed,
    coalesce(2 * n_rows < len(old_ids), false) AS suspect
FROM days
"""


def _create_history_target(
    extracts: DataFrame, *columns: str, max_files: int | None = None
) -> Target:
    """Create a target partitioned by load date, then `columns`, and backfill all extracts."""
    target = create_domain_history_target(
        extracts.sparkSession, *columns, max_files=max_files
    )
    backfill(target, extracts, "extract_date", "backfill")
    return target


def _count_by_load_date(target: Target) -> DataFrame:
    """Count catalog partitions and readable rows per load date."""
    partition_counts_df = build_manifest(
        target.table.partitions(target.layout.partition_columns), ["load_date"]
    )
    row_counts_df = build_manifest(target.read(), ["load_date"])
    return partition_counts_df.withColumnRenamed("n_rows", "n_partitions").join(
        row_counts_df, "load_date", "full"
    )
