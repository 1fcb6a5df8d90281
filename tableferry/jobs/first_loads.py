"""Initial load jobs for each type of partition layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableferry.jobs.school import (
    LOAD_DATE_COLUMN,
    read_domain_extracts,
    read_events,
    get_latest_extract_date,
    create_run,
    create_sandbox_target,
    read_students,
)
from tableferry.jobs.sql_parts import students_by_campus_sql
from tableferry.operators.load import load, with_layout_columns
from tableferry.operators.quarantine import REASON, load_or_quarantine
from tableferry.operators.shards import SHARD, load_shards
from tableferry.plans.spec import MAX_FILES, Layout, Policy
from tableferry.sources.extracts import read_extract, read_extracts
from tableferry.sources.native_types import declared_columns, decode_printed

# Maps each shard database of the `student` table to its extract name.
STUDENT_SHARDS = {
    "school_a": "student_day1",
    "school_b": "student_day2",
    "school_c": "student_day3",
}


def create_unpartitioned(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load events into a new unpartitioned table with a bounded number of files."""
    return _run_initial_load(
        "school.event", read_events(spark, data_dir), Layout(), max_files
    )


EVENTS_SQL = "SELECT * FROM app_event"


def create_by_load_date(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load line items (no primary key, duplicates possible) into one load-date partition."""
    line_items_df = read_extract(spark, data_dir, "lineitem")
    return _run_initial_load(
        "shop.lineitem", line_items_df, Layout.by_load_date(LOAD_DATE_COLUMN), max_files
    )


LINE_ITEMS_BY_LOAD_DATE_SQL = "SELECT *, '2024-03-01' AS update_time FROM lineitem"


def create_by_source_column(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load events by sender account, creating hundreds of partitions, including one hot one."""
    return _run_initial_load(
        "school.event", read_events(spark, data_dir), Layout.by("open_id"), max_files
    )


EVENTS_BY_ACCOUNT_SQL = (
    "SELECT * REPLACE (nullif(open_id, '') AS open_id) FROM app_event"
)


def create_by_typed_columns(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load students partitioned by a date and an integer column, preserving both data types."""
    layout = Layout.by("enrolled_on", "grade")
    return _run_initial_load(
        "school.student", read_students(spark, data_dir, 1), layout, max_files
    )


FIRST_STUDENTS_SQL = "SELECT * FROM student_day1"


def create_by_date_and_column(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load events partitioned by load date, then channel, whose values are not all path-safe."""
    layout = Layout.by_load_date(LOAD_DATE_COLUMN, "channel")
    return _run_initial_load(
        "school.event", read_events(spark, data_dir), layout, max_files
    )


EVENTS_BY_DATE_AND_CHANNEL_SQL = """
SELECT * REPLACE (nullif(channel, '') AS channel), '2024-03-01' AS update_time FROM app_event
"""


def create_with_date_name_clash(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load the latest domain extract, overwriting its `update_time` column with the load date."""
    extracts_df = read_domain_extracts(spark, data_dir)
    snapshot_df = extracts_df.filter(
        col("extract_date") == get_latest_extract_date(extracts_df)
    ).drop("extract_date")
    return _run_initial_load(
        "school.domain_config",
        snapshot_df,
        Layout.by_load_date(LOAD_DATE_COLUMN),
        max_files,
    )


LATEST_DOMAINS_BY_LOAD_DATE_SQL = """
SELECT * EXCLUDE (extract_date) REPLACE ('2024-03-01' AS update_time)
FROM domain_config_daily
WHERE extract_date = (SELECT max(extract_date) FROM domain_config_daily)
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events by channel, quarantine unsafe channels, and return each event's destination."""
    target = create_sandbox_target(spark, "school.event", Layout.by("channel"))
    quarantine = target.table.companion("quarantine")
    load_or_quarantine(target, read_events(spark, data_dir), quarantine, create_run(1))
    accepted_df = target.read().select("event_id", lit("target"), lit(None), "channel")
    rejected_df = quarantine.read().select(
        "event_id", lit("quarantine"), REASON, "channel"
    )
    return accepted_df.union(rejected_df).toDF(
        "event_id", "destination", "reason", "channel"
    )


EVENT_DESTINATIONS_SQL = """
SELECT event_id, if(reason IS NULL, 'target', 'quarantine') AS destination, reason, channel
FROM (
    SELECT *, CASE WHEN channel IS NULL THEN 'null_value' WHEN channel = '' THEN 'empty_value'
                   WHEN contains(channel, '''') THEN 'quote' END AS reason
    FROM app_event
)
"""


def consolidate_sharded_source(
    spark: SparkSession,
    data_dir: str,
    shards: Mapping[str, str] = STUDENT_SHARDS,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Load student shards with differing schemas into one table partitioned by campus."""
    target = create_sandbox_target(
        spark, "school.student", Layout.by("campus"), Policy(max_files)
    )
    snapshots = {
        database: read_extract(spark, data_dir, name)
        for database, name in shards.items()
    }
    load_shards(target, snapshots, create_run(3))
    columns = (
        name for database in sorted(snapshots) for name in snapshots[database].columns
    )
    return target.read().select(SHARD, *dict.fromkeys(columns))


STUDENTS_OF_ALL_DATABASES_SQL = " UNION ALL ".join(
    f"SELECT '{database}' AS msl_dbase, * FROM ({students_by_campus_sql(day)})"
    for day, database in enumerate(STUDENT_SHARDS, start=1)
)


def native_type_load(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Load campus cards from the database's text export, parsed using the declared source types.

    Unsigned integers, bits, years and durations map to types that cover their full range. Zero
    or invalid dates become null, with the raw text preserved in an adjacent column.
    """
    declarations_df, raw_df = read_extracts(
        spark, data_dir, "source_declarations", "campus_card"
    )
    cards_df = decode_printed(raw_df, declared_columns(declarations_df, "school.card"))
    return _run_initial_load("school.card", cards_df, Layout(), max_files)


_CARD_DATES_SQL = ", ".join(
    f"""
    if(card.{name} < '0001', NULL, try_cast(card.{name} AS {sql_type})) AS {name},
    if(card.{name} < '0001' OR try_cast(card.{name} AS {sql_type}) IS NULL, card.{name}, NULL)
        AS {name}_text
    """
    for name, sql_type in [
        ("expires_on", "DATE"),
        ("last_used", "DATETIME"),
        ("synced_at", "DATETIME"),
    ]
)

CARDS_IN_WAREHOUSE_TYPES_SQL = f"""
SELECT card_id, chip_serial::DECIMAL(20, 0) AS chip_serial, swipe_count::BIGINT AS swipe_count,
    locker_no::INTEGER AS locker_no, verified::TINYINT AS verified, is_blocked = '1' AS is_blocked,
    ('0b' || door_mask)::UBIGINT::DECIMAL(20, 0) AS door_mask, card_kind, services,
    issue_year::SMALLINT AS issue_year, {_CARD_DATES_SQL},
    (epoch_us(time_credit::INTERVAL) * 0.000001)::DECIMAL(13, 6) AS time_credit,
    balance::DECIMAL(12, 2) AS balance, points, signal_gain::DOUBLE AS signal_gain, profile,
    unhex(photo) AS photo
FROM campus_card card
"""


def _run_initial_load(
    source: str, snapshot_df: DataFrame, layout: Layout, max_files: int
) -> DataFrame:
    """Load `snapshot_df` into a new target and read it back in the source's column order."""
    target = create_sandbox_target(
        snapshot_df.sparkSession, source, layout, Policy(max_files)
    )
    run = create_run(1)
    load(target, snapshot_df, run)
    return target.read().select(with_layout_columns(snapshot_df, layout, run).columns)
