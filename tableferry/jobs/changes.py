"""Change detection and incremental load jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tableferry.catalog.warehouse import Target
from tableferry.functions.partitions import format_partition_spec
from tableferry.jobs.school import (
    TODAY,
    read_events_with_date,
    create_run,
    create_sandbox_target,
    read_students,
)
from tableferry.jobs.sql_parts import partition_sql
from tableferry.operators.compare import diff_snapshots, reconcile
from tableferry.operators.incremental import (
    RUN_NO,
    append_new_rows,
    find_changes_missed_by_upsert,
    refresh_partitions,
    reload_differences,
    upsert_modified,
)
from tableferry.operators.load import load
from tableferry.operators.manifest import build_manifest
from tableferry.operators.merge import ChangeLogSpec, merge_log
from tableferry.plans.spec import Layout, Run
from tableferry.sources.extracts import read_extract

STUDENT_LOG = ChangeLogSpec(key=("student_id",))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students inserted, updated or deleted between consecutive snapshots."""
    old_df = read_students(spark, data_dir, 1)
    new_df = read_students(spark, data_dir, 2)
    return diff_snapshots(old_df, new_df, ["student_id"])


STUDENT_DIFFERENCES_SQL = """
SELECT coalesce(a.student_id, b.student_id) AS student_id,
    CASE WHEN a.student_id IS NULL THEN 'insert' WHEN b.student_id IS NULL THEN 'delete'
         ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',',
        if(a.student_no IS DISTINCT FROM b.student_no, 'student_no', NULL),
        if(a.full_name IS DISTINCT FROM b.full_name, 'full_name', NULL),
        if(a.campus IS DISTINCT FROM b.campus, 'campus', NULL),
        if(a.grade IS DISTINCT FROM b.grade, 'grade', NULL),
        if(a.enrolled_on IS DISTINCT FROM b.enrolled_on, 'enrolled_on', NULL),
        if(a.balance IS DISTINCT FROM b.balance, 'balance', NULL),
        if(a.is_active IS DISTINCT FROM b.is_active, 'is_active', NULL),
        if(a.remark IS DISTINCT FROM b.remark, 'remark', NULL),
        if(a.modified_at IS DISTINCT FROM b.modified_at, 'modified_at', NULL)
    ) END AS changed_columns
FROM student_day1 a FULL JOIN student_day2 b ON a.student_id = b.student_id
WHERE changed_columns IS DISTINCT FROM ''
"""


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yesterday's load against today's source and flag out-of-sync campuses."""
    target = create_sandbox_target(spark, "school.student", Layout.by("campus"))
    load(target, read_students(spark, data_dir, 1), create_run(1))
    return reconcile(read_students(spark, data_dir, 2), target.read(), ["campus"])


CAMPUS_RECONCILIATION_SQL = f"""
WITH source AS (SELECT * REPLACE ({partition_sql("campus")} AS campus) FROM student_day2),
    target AS (SELECT * REPLACE ({partition_sql("campus")} AS campus) FROM student_day1)
SELECT campus,
    count(*) FILTER (side = 'source') AS n_source, count(*) FILTER (side = 'target') AS n_target,
    count(*) FILTER (side = 'only source') AS n_only_source,
    count(*) FILTER (side = 'only target') AS n_only_target,
    n_only_source + n_only_target = 0 AS in_sync
FROM (
    SELECT campus, 'source' AS side FROM source
    UNION ALL SELECT campus, 'target' FROM target
    UNION ALL SELECT campus, 'only source' FROM (FROM source EXCEPT ALL FROM target)
    UNION ALL SELECT campus, 'only target' FROM (FROM target EXCEPT ALL FROM source)
)
GROUP BY campus
"""


def reload_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the student table to the next snapshot and report which partitions were rewritten."""
    partition_columns = ["enrolled_on", "grade"]
    target = create_sandbox_target(
        spark, "school.student", Layout.by(*partition_columns)
    )
    load(target, read_students(spark, data_dir, 1), Run(TODAY, "1"))
    reload_differences(target, read_students(spark, data_dir, 2), Run(TODAY, "2"))
    return _add_written_by_run(target, build_manifest(target.read(), partition_columns))


INTAKES_AFTER_PARTIAL_RELOAD_SQL = f"""
WITH changed AS (
    (FROM student_day1 EXCEPT FROM student_day2) UNION (FROM student_day2 EXCEPT FROM student_day1)
)
SELECT {partition_sql("enrolled_on")} AS enrolled_on, {partition_sql("grade")} AS grade,
    count(*) FILTER (run = 1) AS n_rows, max(run) AS written_by_run
FROM (SELECT 1 AS run, * FROM student_day2 UNION ALL SELECT 2, * FROM changed)
GROUP BY 1, 2
HAVING n_rows > 0
"""


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event table incrementally over four runs, appending only new rows each time."""
    target = create_sandbox_target(spark, "school.event", Layout.by("event_date"))
    source_df = read_events_with_date(spark, data_dir)
    snapshots = [
        source_df.filter(_created_before(day)) for day in ("2024-02-11", "2024-02-21")
    ]
    for snapshot_df in [*snapshots, source_df, source_df]:
        append_new_rows(target, snapshot_df, ["event_id"], "create_time", create_run(1))
    return target.read().select(*source_df.columns, RUN_NO)


EVENTS_WITH_COPYING_RUN_SQL = """
SELECT *, event_time::DATE AS event_date,
    CASE WHEN create_time < '2024-02-11' THEN 1 WHEN create_time < '2024-02-21' THEN 2
         ELSE 3 END AS run_no
FROM app_event
"""


def refresh_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite only date partitions with new or late events and report which run wrote each."""
    target = create_sandbox_target(spark, "school.event", Layout.by("event_date"))
    source_df = read_events_with_date(spark, data_dir)
    is_new = ~_created_before("2024-02-25")
    load(target, source_df.filter(~is_new), Run(TODAY, "1"))
    date_sources = {"event_date": "event_time"}
    refresh_partitions(
        target, source_df, source_df.filter(is_new), Run(TODAY, "2"), date_sources
    )
    manifest = build_manifest(
        target.read(), ["event_date"], count_if(is_new).alias("n_new_rows")
    )
    return _add_written_by_run(target, manifest)


EVENT_DAYS_AFTER_REFRESH_SQL = f"""
SELECT {partition_sql("event_time::DATE")} AS event_date, count(*) AS n_rows,
    count(*) FILTER (create_time >= '2024-02-25') AS n_new_rows,
    if(n_new_rows > 0, 2, 1) AS written_by_run
FROM app_event
GROUP BY event_date
"""


def upsert_modified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the student rows modified since the last load."""
    target = create_sandbox_target(spark, "school.student", Layout.by("campus"))
    source_df = read_students(spark, data_dir, 2)
    load(target, read_students(spark, data_dir, 1), create_run(1))
    upsert_modified(target, source_df, ["student_id"], "modified_at", create_run(2))
    return target.read().select(source_df.columns)


_MODIFIED_STUDENTS_SQL = """
SELECT * FROM student_day2
WHERE coalesce(modified_at >= (SELECT max(modified_at) FROM student_day1), true)
"""

STUDENTS_AFTER_UPSERT_SQL = f"""
WITH batch AS ({_MODIFIED_STUDENTS_SQL})
SELECT * REPLACE (nullif(campus, '') AS campus)
FROM (FROM batch UNION ALL FROM student_day1 ANTI JOIN batch USING (student_id))
"""


def upsert_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student changes that an upsert using a `modified_at` watermark would miss."""
    target_df = read_students(spark, data_dir, 1)
    source_df = read_students(spark, data_dir, 2)
    return find_changes_missed_by_upsert(
        target_df, source_df, ["student_id"], "modified_at"
    )


CHANGES_MISSED_BY_UPSERT_SQL = f"""
FROM ({STUDENT_DIFFERENCES_SQL}) ANTI JOIN ({_MODIFIED_STUDENTS_SQL}) USING (student_id)
"""


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a week of inserts, updates and deletes into the student table."""
    target = create_sandbox_target(spark, "school.student", Layout.by("campus"))
    snapshot_df = read_students(spark, data_dir, 3)
    load(target, snapshot_df, create_run(3))
    merge_log(
        target,
        read_extract(spark, data_dir, "student_changes"),
        STUDENT_LOG,
        create_run(10),
    )
    return target.read().select(snapshot_df.columns)


STUDENTS_AFTER_CHANGES_SQL = """
WITH deciding AS (
    SELECT * FROM student_changes
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY change_id DESC) = 1
)
SELECT * REPLACE (nullif(campus, '') AS campus)
FROM (
    FROM student_day3 ANTI JOIN deciding USING (student_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_type, changed_at) FROM deciding
    WHERE change_type <> 'delete'
)
"""


def _created_before(day: str) -> Column:
    return col("create_time") < lit(day).cast("timestamp_ntz")


def _add_written_by_run(target: Target, partitions: DataFrame) -> DataFrame:
    """Add `written_by_run`, the latest run number recorded for each partition."""
    last_run = F.max(col("run_name").cast("int")).alias("written_by_run")
    runs_df = target.entries().groupBy("hivepartition").agg(last_run)
    spec = format_partition_spec(target.layout.partition_columns)
    return partitions.join(runs_df, spec == col("hivepartition"), "left").drop(
        "hivepartition"
    )
