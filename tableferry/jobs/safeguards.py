"""Data safeguard jobs: quarantine incomplete extracts, roll back loads and erase personal data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tableferry.jobs.school import (
    ALL_STUDENT_COLUMNS,
    read_domain_extracts,
    create_domain_history_target,
    create_run,
    create_sandbox_target,
    read_students,
)
from tableferry.jobs.sql_parts import partition_sql, students_by_campus_sql
from tableferry.operators.backfill import backfill
from tableferry.operators.erasure import erase_subjects
from tableferry.operators.load import load
from tableferry.operators.manifest import build_manifest
from tableferry.operators.publish import publish_if_complete, rollback_load
from tableferry.plans.spec import MAX_FILES, Layout, Policy, Run
from tableferry.scratch import materialize

_NIGHTLY_RESULT_SCHEMA = """
    extract_date date, status string, n_target_rows long, max_update_time timestamp_ntz,
    n_partitions long
"""


def checked_nightly_publish(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.5,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Publish the nightly domain extracts in date order, quarantining any that look incomplete.

    Returns one row per extract with its publish status and the target's statistics after that run.
    """
    target = create_sandbox_target(
        spark, "school.domain_config", Layout.by("tier"), Policy(max_files)
    )
    quarantine = target.table.companion("quarantine")
    extracts = read_domain_extracts(spark, data_dir)
    row_counts = extracts.groupBy("extract_date").agg(count("*").alias("n_rows"))

    nightly_results = []
    for extract_date, _ in sorted(row_counts.collect()):
        snapshot = extracts.filter(col("extract_date") == extract_date).drop(
            "extract_date"
        )
        published = publish_if_complete(
            target, snapshot, quarantine, Run(extract_date), min_share
        )
        manifest = build_manifest(
            target.read(), ["tier"], F.max("update_time").alias("latest")
        )
        totals = manifest.agg(F.sum("n_rows"), F.max("latest"), count("*")).collect()[0]
        nightly_results.append(
            (extract_date, "published" if published else "held", *totals)
        )

    ledger_counts = (
        target.entries().groupBy(col("run_date").alias("extract_date")).count()
    )
    return (
        spark.createDataFrame(nightly_results, _NIGHTLY_RESULT_SCHEMA)
        .join(row_counts, "extract_date")
        .join(ledger_counts, "extract_date", "left")
        .select(
            *("extract_date", "status", "n_rows"),
            zeroifnull("count").alias("n_ledger_rows"),
            *("n_target_rows", "max_update_time", "n_partitions"),
        )
    )


NIGHTLY_PUBLISH_STATUS_SQL = f"""
WITH RECURSIVE extracts AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS night, count(*) AS n_rows,
        max(update_time) AS max_update_time, count(DISTINCT {partition_sql("tier")}) AS n_partitions
    FROM domain_config_daily
    GROUP BY extract_date
), nights AS (
    SELECT night, night AS visible FROM extracts WHERE night = 1
    UNION ALL
    SELECT new.night, if(2 * new.n_rows < old.n_rows, old.night, new.night)
    FROM nights
        JOIN extracts old ON old.night = nights.visible
        JOIN extracts new ON new.night = nights.night + 1
)
SELECT own.extract_date, if(own.night = visible, 'published', 'held') AS status, own.n_rows,
    if(own.night = visible, own.n_partitions, 0) AS n_ledger_rows, seen.n_rows AS n_target_rows,
    seen.max_update_time, seen.n_partitions
FROM nights JOIN extracts own USING (night) JOIN extracts seen ON seen.night = visible
"""


def rollback_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and roll back a student reload, then a rebuild, returning a snapshot after each step."""
    policy = Policy(max_files=None, keep_previous=True)
    target = create_sandbox_target(spark, "school.student", Layout.by("campus"), policy)
    snapshots = []

    def capture_snapshot() -> None:
        df = target.read()
        step_columns = {
            "step_no": lit(len(snapshots) + 2),
            "n_columns": lit(len(df.columns)),
        }
        snapshots.append(materialize(df.withColumns(step_columns)))

    load(target, read_students(spark, data_dir, 1), create_run(1))
    for day in (2, 3):
        run = create_run(day)
        load(target, read_students(spark, data_dir, day), run)
        capture_snapshot()
        rollback_load(target, run)
        capture_snapshot()
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), snapshots
    )
    return combined_df.select("step_no", "n_columns", *ALL_STUDENT_COLUMNS)


STUDENTS_AFTER_EACH_STEP_SQL = " UNION ALL ".join(f"""
    SELECT {step_no} AS step_no,
        (SELECT count(*)::INTEGER FROM (DESCRIBE student_day{day})) AS n_columns, *
    FROM ({students_by_campus_sql(day)})
    """ for step_no, day in enumerate([2, 1, 3, 1], start=2))


def erase_from_history(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Erase the domain records of students deleted at the source, across all load dates."""
    target = create_domain_history_target(spark, "tier", max_files=max_files)
    extracts = read_domain_extracts(spark, data_dir)
    backfill(target, extracts, "extract_date", "backfill")

    day1_ids, day3_ids = (
        read_students(spark, data_dir, day).select("student_id") for day in (1, 3)
    )
    erase_subjects(target, day1_ids.subtract(day3_ids), create_run(3))
    return target.read().select(*extracts.drop("extract_date").columns, "load_date")


DOMAIN_HISTORY_AFTER_ERASURE_SQL = """
SELECT * EXCLUDE (extract_date) REPLACE (nullif(tier, '') AS tier),
    extract_date::VARCHAR AS load_date
FROM domain_config_daily
    ANTI JOIN (SELECT student_id FROM student_day1 EXCEPT SELECT student_id FROM student_day3)
    USING (student_id)
"""
