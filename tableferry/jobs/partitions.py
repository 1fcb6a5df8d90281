"""Jobs that profile, list and drop partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.functions.partitions import (
    format_partition_spec,
    format_partition_location,
)
from tableferry.functions.text import format_hour
from tableferry.jobs.school import (
    NEWEST_INTAKE,
    WAREHOUSE_ROOT,
    read_events_with_date,
    read_events,
    create_run,
    create_sandbox_target,
    read_students,
)
from tableferry.jobs.sql_parts import partition_sql
from tableferry.operators.load import load
from tableferry.operators.manifest import build_manifest
from tableferry.operators.partitions import drop_partitions
from tableferry.operators.profile import (
    find_colliding_values,
    estimate_partition_counts,
    find_hot_values,
    profile_columns,
)
from tableferry.plans.spec import Layout
from tableferry.sources.ranges import range_sizes

CANDIDATE_COLUMNS = ("open_id", "student_id", "session_id", "event_type", "channel")

CANDIDATE_LAYOUTS = (
    ("open_id",),
    ("student_id",),
    ("session_id",),
    ("open_id", "event_type"),
    ("channel", "student_id"),
    ("event_date", "open_id"),
)


def partition_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partition manifest for a high-cardinality event layout: channel and student."""
    columns = ["channel", "student_id"]
    manifest_df = build_manifest(read_events(spark, data_dir), columns)
    return manifest_df.select(
        *columns, format_partition_spec(columns).alias("hivepartition"), "n_rows"
    )


CHANNEL_STUDENT_MANIFEST_SQL = f"""
SELECT channel, student_id,
    'channel=''' || channel || ''', student_id=''' || student_id || '''' AS hivepartition,
    count(*) AS n_rows
FROM (
    SELECT {partition_sql("channel")} AS channel, {partition_sql("student_id")} AS student_id
    FROM app_event
)
GROUP BY ALL
"""


def partition_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse path of each event partition, by hour and sender account."""
    columns = ["event_hour", "open_id"]
    events_df = read_events(spark, data_dir).withColumn(
        "event_hour", format_hour(col("event_time"))
    )
    location = format_partition_location(
        f"{WAREHOUSE_ROOT}/ods.db/event", columns
    ).alias("partition_location")
    return build_manifest(events_df, columns).select(*columns, location, "n_rows")


HOUR_ACCOUNT_LOCATIONS_SQL = f"""
SELECT event_hour, open_id,
    replace('/user/hive/warehouse/ods.db/event/event_hour=' || event_hour || '/open_id=' || open_id,
            ':', '%3A') AS partition_location,
    count(*) AS n_rows
FROM (
    SELECT {partition_sql("strftime(event_time, '%Y-%m-%d %H:00:00')")} AS event_hour,
        {partition_sql("open_id")} AS open_id
    FROM app_event
)
GROUP BY ALL
"""


def drop_batch_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the (campus, grade) partitions in the latest intake and return the remaining rows."""
    target = create_sandbox_target(
        spark, "school.student", Layout.by("campus", "grade")
    )
    snapshot_df = read_students(spark, data_dir, 1)
    load(target, snapshot_df, create_run(1))
    intake_df = read_students(spark, data_dir, 2).filter(
        col("enrolled_on") >= NEWEST_INTAKE
    )
    drop_partitions(target.table, intake_df)
    return target.read().select(snapshot_df.columns)


STUDENTS_OUTSIDE_INTAKE_PARTITIONS_SQL = """
SELECT * REPLACE (nullif(campus, '') AS campus)
FROM student_day1 stored
WHERE NOT EXISTS (
    FROM student_day2 batch
    WHERE batch.enrolled_on >= DATE '2024-01-01'
        AND coalesce(batch.campus, '') = coalesce(stored.campus, '')
        AND batch.grade IS NOT DISTINCT FROM stored.grade
)
"""


def partition_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality and skew of each candidate partition column."""
    return profile_columns(read_events(spark, data_dir), CANDIDATE_COLUMNS)


CANDIDATE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_partitions,
        coalesce(max(size) FILTER (value = '__HIVE_DEFAULT_PARTITION__'), 0) AS n_default_rows,
        max(size) AS largest_rows, list(size ORDER BY size)[(count(*) + 1) // 2] AS median_rows,
        count(*) FILTER (size < 100) AS n_small_partitions
    FROM (SELECT {partition_sql(name)} AS value, count(*) AS size FROM app_event GROUP BY ALL)
    """ for name in CANDIDATE_COLUMNS)


def partition_value_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate partition values that may collide in a metastore or file system."""
    return find_colliding_values(read_events(spark, data_dir), CANDIDATE_COLUMNS)


COLLIDING_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, *, lower(rtrim(partition_value, ' ')) AS folded_value,
        count(*) OVER (PARTITION BY folded_value) AS n_spellings
    FROM (SELECT {partition_sql(name)} AS partition_value, count(*) AS n_rows FROM app_event
          GROUP BY ALL)
    QUALIFY n_spellings > 1
    """ for name in CANDIDATE_COLUMNS)


def approx_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partition count of each candidate layout in a single low-cost pass."""
    return estimate_partition_counts(
        read_events_with_date(spark, data_dir), CANDIDATE_LAYOUTS
    )


def approx_hot_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: accounts, students and sessions with at least 1% of all events."""
    return find_hot_values(
        read_events(spark, data_dir),
        ("open_id", "student_id", "session_id"),
        share=0.01,
    )


def approx_read_bounds(
    spark: SparkSession, data_dir: str, n_ranges: int = 16
) -> DataFrame:
    """Split the skewed event IDs into ranges with similar row counts for a parallel read."""
    return range_sizes(read_events(spark, data_dir), "event_id", n_ranges)
