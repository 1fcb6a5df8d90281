"""Source readers and target factories for the school platform jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableferry.catalog.warehouse import Target, Warehouse
from tableferry.plans.spec import Layout, Policy, Run
from tableferry.sources.extracts import read_extract

# Snapshot date of the first extracts and all listings.
TODAY = date(2024, 3, 1)

# Conventional name of the added load-date column.
LOAD_DATE_COLUMN = "update_time"

# Warehouse root directory in the exported listings.
WAREHOUSE_ROOT = "/user/hive/warehouse"

# Students who enrolled on or after this date belong to the newest intake.
NEWEST_INTAKE = date(2024, 1, 1)

# Columns of the `student` source table across all schema versions.
ALL_STUDENT_COLUMNS = (
    *(
        "student_id",
        "student_no",
        "full_name",
        "campus",
        "grade",
        "enrolled_on",
        "balance",
    ),
    *("is_active", "remark", "modified_at", "email", "credits"),
)

# `max_files` also limits write parallelism, so only jobs that guarantee a file limit set it.
SIZE_BASED_POLICY = Policy(max_files=None)
KEEP_HISTORY_POLICY = Policy(max_files=None, keep_history=True)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `event` source table."""
    return read_extract(spark, data_dir, "app_event")


def read_events_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events and derive `event_date` from the client-side timestamp."""
    return read_events(spark, data_dir).withColumn(
        "event_date", col("event_time").cast("date")
    )


def read_students(spark: SparkSession, data_dir: str, day: int) -> DataFrame:
    """Read the snapshot of the `student` source table for day 1, 2 or 3."""
    return read_extract(spark, data_dir, f"student_day{day}")


def read_domain_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily extracts of the `domain_config` source table, identified by `extract_date`."""
    return read_extract(spark, data_dir, "domain_config_daily")


def create_run(day: int) -> Run:
    """Create a run for the given day, where `TODAY` is day 1."""
    return Run(TODAY + timedelta(day - 1))


def create_sandbox_target(
    spark: SparkSession,
    source: str,
    layout: Layout = Layout(),
    policy: Policy = SIZE_BASED_POLICY,
) -> Target:
    """Create the target `ods.TABLE` for the source `DATABASE.TABLE` in a new, empty warehouse."""
    table_name = source.partition(".")[2]
    return Warehouse.sandbox(spark).target(source, f"ods.{table_name}", layout, policy)


def get_latest_extract_date(extracts: DataFrame) -> date | None:
    """Return the date of the latest domain extract, or None if there are no extracts."""
    return extracts.agg(F.max("extract_date")).first()[0]


def create_domain_history_target(
    spark: SparkSession, *columns: str, max_files: int | None = None
) -> Target:
    """Create a full-history `domain_config` target, partitioned by `load_date`, then `columns`."""
    layout = Layout.by_load_date("load_date", *columns)
    policy = Policy(max_files, keep_history=True)
    return create_sandbox_target(spark, "school.domain_config", layout, policy)
