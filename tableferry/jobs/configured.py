"""Load jobs whose target table and partition layout come from the control table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog.ledger import ENTRY_COLUMNS
from tableferry.catalog.warehouse import Warehouse
from tableferry.jobs.school import TODAY
from tableferry.jobs.sql_parts import CONTROL_LISTS_SQL, partition_sql
from tableferry.operators.configured import SourceReader, load_source, load_sources
from tableferry.plans.control import DEFAULT_SOURCE
from tableferry.plans.spec import Policy, Run
from tableferry.sources.extracts import read_extract

# Maps each source table in the nightly run to its extract name.
NIGHTLY_SOURCES = {
    "event": "app_event",
    "student": "student_day1",
    "customer": "customer",
    "orders": "orders",
    "lineitem": "lineitem",
    "supplier": "supplier",
    "part": "part",
}


def load_by_table_name(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_SOURCE,
    run_date: date = TODAY,
    policy: Policy = Policy(),
) -> DataFrame:
    """Load one source using its control row and return the partitions written."""
    control_df = read_extract(spark, data_dir, "load_control")
    reader = _extract_reader(spark, data_dir)
    run = Run(run_date)
    target = load_source(
        Warehouse.sandbox(spark), control_df, name, reader, run, policy
    )
    return target.entries(run).select(*ENTRY_COLUMNS, "n_rows")


EVENT_PARTITIONS_AS_CONFIGURED_SQL = f"""
WITH control AS (
    SELECT * FROM ({CONTROL_LISTS_SQL}) WHERE msl_table = 'event' ORDER BY control_id DESC LIMIT 1
), texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM app_event
)
SELECT msl_dbase || '.' || msl_table AS mysqltable, hv_dbase || '.' || hv_table AS hivetable,
    if(unpartitioned, 'null', array_to_string([
        name || '=''' || if(uses_added AND name = added[1], '2024-03-01',
                            {partition_sql("json_extract_string(fields, name)")}) || ''''
        FOR name IN used], ', ')) AS hivepartition,
    count(*) AS n_rows
FROM (SELECT to_json(texts) AS fields, 'event' AS msl_table FROM texts)
    JOIN control USING (msl_table)
GROUP BY ALL
"""


def load_configured_tables(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    policy: Policy = Policy(),
) -> DataFrame:
    """Load each nightly source with its configured layout and return a per-source status report."""
    control_df = read_extract(spark, data_dir, "load_control")
    source_names = list(NIGHTLY_SOURCES)
    reader = _extract_reader(spark, data_dir)
    return load_sources(
        Warehouse.sandbox(spark),
        control_df,
        source_names,
        reader,
        Run(run_date),
        policy,
    )


_NIGHTLY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS msl_table, to_json(row) AS fields FROM {extract} row"
    for name, extract in NIGHTLY_SOURCES.items()
)

_NIGHTLY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS msl_table, list(column_name) AS names FROM (DESCRIBE {extract})"
    for name, extract in NIGHTLY_SOURCES.items()
)

NIGHTLY_REPORT_SQL = f"""
WITH control AS (
    SELECT * FROM ({CONTROL_LISTS_SQL})
    QUALIFY control_id = max(control_id) OVER (PARTITION BY msl_table)
), judged AS (
    SELECT *, CASE
        WHEN control_id IS NULL THEN 'no_control'
        WHEN regexp_full_match(msl_dbase, '\\w+') AND regexp_full_match(hv_dbase, '\\w+')
            AND regexp_full_match(hv_table, '\\w+')
            AND (unpartitioned OR uses_added OR uses_existing)
            AND (NOT uses_added OR len(added) = 1)
            AND (NOT uses_existing OR len(existing) > 0 AND list_has_all(names, existing))
            AND list_unique([lower(name) FOR name IN used]) = len(used)
            AND NOT list_has_all([lower(name) FOR name IN used], [lower(name) FOR name IN names])
            THEN 'loaded'
        ELSE 'invalid' END AS status
    FROM ({_NIGHTLY_COLUMNS_SQL}) LEFT JOIN control USING (msl_table)
), loaded AS (
    SELECT msl_table, hv_dbase || '.' || hv_table AS hivetable, count(fields) AS n_rows,
        count(DISTINCT [{partition_sql("json_extract_string(fields, name)")}
                        FOR name IN if(uses_existing, existing, [])])
            FILTER (NOT unpartitioned AND fields IS NOT NULL) AS n_partitions
    FROM judged LEFT JOIN ({_NIGHTLY_ROWS_SQL}) USING (msl_table)
    WHERE status = 'loaded'
    GROUP BY ALL
)
SELECT msl_table, status, hivetable, n_rows, n_partitions
FROM judged LEFT JOIN loaded USING (msl_table)
"""


def _extract_reader(spark: SparkSession, data_dir: str) -> SourceReader:
    return lambda control_row: read_extract(
        spark,
        data_dir,
        NIGHTLY_SOURCES.get(control_row.source_table, control_row.source_table),
    )
