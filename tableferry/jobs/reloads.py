"""Jobs that load into an existing target: reloads, schema evolution and load ledger updates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableferry.catalog.ledger import ENTRY_COLUMNS
from tableferry.catalog.warehouse import Warehouse
from tableferry.jobs.school import (
    LOAD_DATE_COLUMN,
    KEEP_HISTORY_POLICY,
    read_events,
    create_run,
    create_sandbox_target,
    read_students,
)
from tableferry.jobs.sql_parts import partition_sql
from tableferry.operators.load import load
from tableferry.plans.spec import MAX_FILES, Layout, Policy
from tableferry.sources.extracts import read_extract

BY_LOAD_DATE = Layout.by_load_date(LOAD_DATE_COLUMN)


def reload_unpartitioned(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Overwrite an unpartitioned table with the next day's snapshot."""
    target = create_sandbox_target(spark, "school.student", Layout(), Policy(max_files))
    for day in (1, 2):
        load(target, read_students(spark, data_dir, day), create_run(day))
    return target.read()


SECOND_STUDENTS_SQL = "SELECT * FROM student_day2"


def reload_by_load_date(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Reload a load-date table that keeps no history, so that only the newest day remains."""
    target = create_sandbox_target(
        spark, "school.student", BY_LOAD_DATE, Policy(max_files)
    )
    for day in (1, 2):
        load(target, read_students(spark, data_dir, day), create_run(day))
    return target.read()


SECOND_STUDENTS_BY_LOAD_DATE_SQL = (
    "SELECT *, '2024-03-02' AS update_time FROM student_day2"
)


def reload_by_source_column(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Reload a campus-partitioned table after campuses are added or removed and students move."""
    target = create_sandbox_target(
        spark, "school.student", Layout.by("campus"), Policy(max_files)
    )
    day2_df = read_students(spark, data_dir, 2)
    load(target, read_students(spark, data_dir, 1), create_run(1))
    load(target, day2_df, create_run(2))
    return target.read().select(day2_df.columns)


SECOND_STUDENTS_BY_CAMPUS_SQL = (
    "SELECT * REPLACE (nullif(campus, '') AS campus) FROM student_day2"
)


def reload_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a day's partitions loaded from the wrong snapshot, preserving the previous day."""
    layout = Layout.by_load_date(LOAD_DATE_COLUMN, "campus")
    target = create_sandbox_target(spark, "school.student", layout, KEEP_HISTORY_POLICY)
    day1_df = read_students(spark, data_dir, 1)
    load(target, day1_df, create_run(1))
    load(target, day1_df, create_run(2))
    load(target, read_students(spark, data_dir, 2), create_run(2))
    return target.read().select(*day1_df.columns, LOAD_DATE_COLUMN)


TWO_DAYS_BY_CAMPUS_SQL = """
SELECT * REPLACE (nullif(campus, '') AS campus), '2024-03-01' AS update_time FROM student_day1
UNION ALL
SELECT * REPLACE (nullif(campus, '') AS campus), '2024-03-02' FROM student_day2
"""


def evolve_by_recreate(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES
) -> DataFrame:
    """Rebuild a target with history disabled from a snapshot that has new columns."""
    target = create_sandbox_target(
        spark, "school.student", BY_LOAD_DATE, Policy(max_files)
    )
    for day in (2, 3):
        load(target, read_students(spark, data_dir, day), create_run(day))
    return target.read()


THIRD_STUDENTS_BY_LOAD_DATE_SQL = (
    "SELECT *, '2024-03-03' AS update_time FROM student_day3"
)


def evolve_by_adding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a snapshot's new columns to a history table without rewriting earlier partitions."""
    target = create_sandbox_target(
        spark, "school.student", BY_LOAD_DATE, KEEP_HISTORY_POLICY
    )
    for day in (2, 3):
        load(target, read_students(spark, data_dir, day), create_run(day))
    return target.read()


TWO_DAYS_WITH_ALL_COLUMNS_SQL = """
SELECT * EXCLUDE (update_time), update_time
FROM (
    SELECT *, '2024-03-02' AS update_time FROM student_day2
    UNION ALL BY NAME
    SELECT *, '2024-03-03' AS update_time FROM student_day3
)
"""


def load_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one target four times and report the action taken and target state after each run."""
    target = create_sandbox_target(spark, "school.student", Layout.by("campus"))
    state_dfs = []
    for run_no, day in enumerate((1, 2, 3, 3), start=1):
        run = create_run(day)
        action = load(target, read_students(spark, data_dir, day), run)
        state_dfs.append(
            target.entries(run).select(
                lit(run_no).alias("run_no"),
                lit(action.value).alias("action"),
                "hivepartition",
                "n_rows",
                lit(len(target.read().columns)).alias("n_columns"),
            )
        )
    return reduce(DataFrame.union, state_dfs)


STATES_AFTER_EACH_RUN_SQL = " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, '{action}' AS action,
        'campus=''' || {partition_sql("campus")} || '''' AS hivepartition, count(*) AS n_rows,
        (SELECT count(*)::INTEGER FROM (DESCRIBE student_day{day})) AS n_columns
    FROM student_day{day}
    GROUP BY hivepartition
    """
    for run_no, (action, day) in enumerate(
        [("create", 1), ("reload", 2), ("evolve", 3), ("reload", 3)], start=1
    )
)


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing load ledger, run three loads, and return the updated ledger."""
    warehouse = Warehouse.sandbox(spark)
    warehouse.ledger.import_entries(
        read_extract(spark, data_dir, "load_ledger"), "past_loads"
    )
    target = warehouse.target(
        "school.student", "ods.student", Layout.by("campus", "grade")
    )
    for day in (1, 2):
        load(target, read_students(spark, data_dir, day), create_run(day))
    load(
        warehouse.target("school.event", "ods.event"),
        read_events(spark, data_dir),
        create_run(2),
    )
    return warehouse.ledger.read().select(*ENTRY_COLUMNS)


LEDGER_AFTER_THREE_LOADS_SQL = f"""
SELECT mysqltable, hivetable, hivepartition FROM load_ledger
UNION ALL
SELECT 'school.student', 'ods.student', 'campus=''' || campus || ''', grade=''' || grade || ''''
FROM (
    SELECT DISTINCT day, {partition_sql("campus")} AS campus, {partition_sql("grade")} AS grade
    FROM (SELECT 1 AS day, * FROM student_day1 UNION ALL SELECT 2, * FROM student_day2)
)
UNION ALL
SELECT 'school.event', 'ods.event', 'null'
"""
