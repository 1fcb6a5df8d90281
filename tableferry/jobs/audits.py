"""Audits of the exported ledger, catalog and file listing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableferry.audits import ledger, lineage, storage
from tableferry.jobs.school import LOAD_DATE_COLUMN, TODAY, WAREHOUSE_ROOT
from tableferry.jobs.sql_parts import DATA_FILES_SQL, ascii_lower_sql
from tableferry.sources.extracts import read_extract, read_extracts

_DATED_LEDGER_SQL = r"""
SELECT * REPLACE (if(year(load_date) > 0, load_date, NULL) AS load_date)
FROM (
    SELECT *, try_cast(
        regexp_extract(hivepartition, '^update_time=''(\d{4}-\d\d-\d\d)''', 1) AS DATE) AS load_date
    FROM load_ledger
)
"""


def ledger_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger's partition specs into columns and values, flagging malformed specs."""
    return ledger.parse_partitions(read_extract(spark, data_dir, "load_ledger"))


PARSED_PARTITION_SPECS_SQL = r"""
WITH RECURSIVE texts AS (SELECT DISTINCT hivetable, hivepartition FROM load_ledger),
items AS (
    SELECT *, 0 AS level, {'name': '', 'value': '', 'rest': ', ' || hivepartition} AS item
    FROM texts
    UNION ALL
    SELECT hivetable, hivepartition, level + 1, regexp_extract(
        item.rest, '(?s)^, (\w+)=''(.*?)''(, \w+=''.*)?$', ['name', 'value', 'rest'])
    FROM items
    WHERE item.rest <> ''
), sound AS (
    SELECT hivetable, hivepartition FROM items
    WHERE level > 0
    GROUP BY ALL
    HAVING bool_and(coalesce(item.name, '') <> '')
)
SELECT hivetable, hivepartition, level AS partition_level, 'ok' AS status,
    item.name AS column_name, item.value AS column_value
FROM items SEMI JOIN sound USING (hivetable, hivepartition)
WHERE level > 0
UNION ALL
SELECT *, 0, if(hivepartition = 'null', 'unpartitioned', 'malformed'), NULL, NULL
FROM texts ANTI JOIN sound USING (hivetable, hivepartition)
"""


def ledger_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each target's load history: sources, partitions, rewrites and last load date."""
    return ledger.summarize_targets(
        read_extract(spark, data_dir, "load_ledger"), LOAD_DATE_COLUMN
    )


TARGET_SUMMARY_SQL = f"""
SELECT hivetable, count(*) AS n_entries, count(DISTINCT mysqltable) AS n_sources,
    count(DISTINCT nullif(hivepartition, 'null')) AS n_partitions, max(n_writes) AS max_writes,
    max(load_date) AS last_load_date
FROM (
    SELECT *, count(*) OVER (PARTITION BY hivetable, hivepartition) AS n_writes
    FROM ({_DATED_LEDGER_SQL})
)
GROUP BY hivetable
"""


def ledger_missing_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find gaps in the load dates of daily targets and flag targets that have stalled."""
    return ledger.find_load_gaps(
        read_extract(spark, data_dir, "load_ledger"), LOAD_DATE_COLUMN, today
    )


LOAD_GAPS_SQL = f"""
WITH loaded AS (SELECT * FROM ({_DATED_LEDGER_SQL}) WHERE load_date <= DATE '2024-03-01'),
due AS (
    SELECT hivetable,
        unnest(generate_series(min(load_date), DATE '2024-03-01', INTERVAL 1 DAY))::DATE
            AS load_date
    FROM loaded
    GROUP BY hivetable
), missed AS (
    SELECT *,
        load_date - (row_number() OVER (PARTITION BY hivetable ORDER BY load_date))::INTEGER AS gap
    FROM due ANTI JOIN loaded USING (hivetable, load_date)
)
SELECT hivetable, min(load_date) AS gap_start, max(load_date) AS gap_end,
    count(*)::INTEGER AS n_days, gap_end = DATE '2024-03-01' AS stalled
FROM missed
GROUP BY hivetable, gap
"""


def ledger_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the partitions recorded in the ledger with those registered in the catalog."""
    tables = read_extracts(spark, data_dir, "load_ledger", "catalog_partitions")
    return ledger.compare_with_catalog(*tables)


LEDGER_AGAINST_CATALOG_SQL = f"""
WITH listed AS (
    SELECT hv_dbase || '.' || hv_table AS target, array_to_string([
        if(length(piece) = 3, chr(('0x' || piece[2:])::INTEGER), piece)
        FOR piece IN regexp_extract_all(
            replace(replace(partition_name, '=', '='''), '/', ''', ') || '''',
            '(?s)%[0-7][0-9A-Fa-f]|.')], '') AS text
    FROM catalog_partitions
)
SELECT {ascii_lower_sql("target")} AS hivetable,
    replace(text, '__HIVE_DEFAULT_PARTITION__', '') AS hivepartition,
    if(count(DISTINCT side) = 2, 'both', any_value(side) || '_only') AS status,
    count(*) FILTER (side = 'ledger') AS n_ledger_rows
FROM (
    SELECT *, 'catalog' AS side FROM listed
    UNION ALL
    SELECT hivetable, hivepartition, 'ledger' FROM load_ledger WHERE hivepartition <> 'null'
)
GROUP BY 1, 2
"""


def lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources and targets that are connected by lineage and must be migrated together."""
    return lineage.find_connected_tables(read_extract(spark, data_dir, "load_ledger"))


CONNECTED_TABLES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT mysqltable AS source, {ascii_lower_sql("hivetable")} AS target FROM load_ledger
), steps AS (
    SELECT 'source' AS side, source AS table_name, 'target' AS to_side, target AS to_name FROM links
    UNION ALL
    SELECT 'target', target, 'source', source FROM links
), reached AS (
    SELECT 'source' AS side, source AS table_name, source AS origin FROM links
    UNION
    SELECT to_side, to_name, origin FROM reached JOIN steps USING (side, table_name)
)
SELECT *, count(*) FILTER (side = 'source') OVER whole_group AS n_sources,
    count(*) FILTER (side = 'target') OVER whole_group AS n_targets
FROM (SELECT side, table_name, min(origin) AS group_name FROM reached GROUP BY ALL)
WINDOW whole_group AS (PARTITION BY group_name)
"""


def catalog_storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered partition directories and catalog partitions with no data files."""
    tables = read_extracts(spark, data_dir, "warehouse_files", "catalog_partitions")
    return storage.compare_with_catalog(*tables)


STORAGE_AGAINST_CATALOG_SQL = f"""
WITH stored AS (
    SELECT folder, count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes
    FROM ({DATA_FILES_SQL})
    WHERE regexp_matches(folder, '=[^/]*$')
    GROUP BY folder
), listed AS (
    SELECT DISTINCT rtrim(partition_location, '/') AS folder, true AS known FROM catalog_partitions
)
SELECT folder,
    CASE WHEN stored.n_files IS NULL THEN 'no_data' WHEN known THEN 'ok'
         ELSE 'unregistered' END AS status,
    coalesce(stored.n_files, 0) AS n_files, coalesce(stored.n_bytes, 0) AS n_bytes
FROM stored FULL JOIN listed USING (folder)
"""


def file_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directories with more data files than their size requires or the file limit allows."""
    return storage.find_fragmented_folders(
        read_extract(spark, data_dir, "warehouse_files")
    )


FRAGMENTED_FOLDERS_SQL = f"""
SELECT folder, count(*) AS n_files, count(*) FILTER (size_bytes = 0) AS n_empty_files,
    sum(size_bytes)::BIGINT AS n_bytes,
    least(16, greatest(1, (n_bytes + 134217727) // 134217728))::INTEGER AS wanted_files,
    n_files > 16 AS over_limit
FROM ({DATA_FILES_SQL})
GROUP BY folder
HAVING n_files > wanted_files
"""


def orphan_table_folders(
    spark: SparkSession, data_dir: str, root: str = WAREHOUSE_ROOT
) -> DataFrame:
    """Find the directories of tables that are no longer in the catalog and report their size."""
    tables = read_extracts(spark, data_dir, "warehouse_files", "target_columns")
    return storage.find_orphan_folders(*tables, root)


ORPHAN_FOLDERS_SQL = rf"""
WITH files AS (
    SELECT *, regexp_extract(
        file_path, '^/user/hive/warehouse/([^/]+)\.db/([^/]+)/', ['db', 'name']) AS owner
    FROM warehouse_files
)
SELECT owner.db AS hv_dbase, owner.name AS hv_table, count(*) AS n_files,
    sum(size_bytes)::BIGINT AS n_bytes, max(modified_at) AS last_modified
FROM files
WHERE owner.name <> '' AND NOT EXISTS (
    FROM target_columns known
    WHERE {ascii_lower_sql("known.hv_dbase")} = {ascii_lower_sql("owner.db")}
        AND {ascii_lower_sql("known.hv_table")} = {ascii_lower_sql("owner.name")}
)
GROUP BY ALL
"""


def abandoned_write_audit(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find staging directories left by failed loads before `today` and report their size."""
    return storage.find_abandoned_writes(
        read_extract(spark, data_dir, "warehouse_files"), today
    )


ABANDONED_WRITES_SQL = """
WITH files AS (
    SELECT *, string_split(file_path, '/')[:-2] AS levels, list_position([
        level = '_temporary' OR level LIKE '.spark-staging%' OR level LIKE '.hive-staging%'
        FOR level IN levels[2:]], true) + 1 AS depth
    FROM warehouse_files
)
SELECT array_to_string(levels[:depth], '/') AS folder, count(*) AS n_files,
    sum(size_bytes)::BIGINT AS n_bytes, max(modified_at) AS last_modified
FROM files
WHERE depth IS NOT NULL
GROUP BY ALL
HAVING last_modified < TIMESTAMP '2024-03-01'
"""


def folder_layout_audit(
    spark: SparkSession, data_dir: str, root: str = WAREHOUSE_ROOT
) -> DataFrame:
    """Find files that are unreadable because their paths do not match the table's partitioning."""
    tables = read_extracts(spark, data_dir, "warehouse_files", "target_columns")
    return storage.find_misplaced_files(*tables, root)


MISPLACED_FILES_SQL = f"""
WITH stored AS (
    SELECT {ascii_lower_sql("levels[5][:-4] || '.' || levels[6]")} AS hivetable, size_bytes,
        coalesce(array_to_string([split_part(level, '=', 1) FOR level IN levels[7:]], ','), '')
            AS folder_columns
    FROM (SELECT *, string_split(folder, '/') AS levels FROM ({DATA_FILES_SQL}))
    WHERE folder LIKE '/user/hive/warehouse/%' AND levels[5] LIKE '_%.db' AND levels[6] <> ''
), layouts AS (
    SELECT {ascii_lower_sql("hv_dbase || '.' || hv_table")} AS hivetable,
        coalesce(string_agg(column_name, ',' ORDER BY partition_level, column_name)
                 FILTER (partition_level IS NOT NULL), '') AS folder_columns
    FROM target_columns
    GROUP BY hv_dbase, hv_table
), tables AS (
    SELECT hivetable, string_agg(folder_columns, ';' ORDER BY folder_columns) AS catalog_columns
    FROM (SELECT DISTINCT * FROM layouts)
    GROUP BY ALL
)
SELECT hivetable, folder_columns, catalog_columns, count(*) AS n_files,
    sum(size_bytes)::BIGINT AS n_bytes
FROM stored ANTI JOIN layouts USING (hivetable, folder_columns) JOIN tables USING (hivetable)
GROUP BY ALL
"""


def snapshot_size_forecast(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 31),
    root: str = WAREHOUSE_ROOT,
) -> DataFrame:
    """Fit a linear trend to each daily target's snapshot sizes and forecast its size on `day`."""
    files_df = read_extract(spark, data_dir, "warehouse_files")
    return storage.forecast_sizes(files_df, root, LOAD_DATE_COLUMN, day)


_SNAPSHOT_SIZES_SQL = rf"""
SELECT owner.db || '.' || owner.name AS hivetable, try_cast(owner.day AS DATE) AS load_date,
    sum(size_bytes) AS n_bytes
FROM (
    SELECT size_bytes, regexp_extract(file_path,
        '^/user/hive/warehouse/([^/]+)\.db/([^/]+)/update_time=(\d\d\d\d-\d\d-\d\d)/',
        ['db', 'name', 'day']) AS owner
    FROM ({DATA_FILES_SQL})
)
WHERE year(load_date) > 0
GROUP BY ALL
"""

SIZE_FORECAST_SQL = f"""
SELECT hivetable, count(*) AS n_days,
    (n_days * sum(x * y) - sum(x) * sum(y)) / (n_days * sum(x * x) - sum(x) * sum(x))
        AS bytes_per_day,
    avg(y) - bytes_per_day * avg(x) AS forecast_bytes
FROM (SELECT *, load_date - DATE '2024-03-31' AS x, n_bytes AS y FROM ({_SNAPSHOT_SIZES_SQL}))
GROUP BY hivetable
HAVING n_days >= 3
"""


def retention_impact(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    keep_days: int = 7,
    root: str = WAREHOUSE_ROOT,
) -> DataFrame:
    """Report the space a retention policy would reclaim and the targets it would leave empty."""
    files_df = read_extract(spark, data_dir, "warehouse_files")
    return storage.estimate_retention_impact(
        files_df, root, LOAD_DATE_COLUMN, today, keep_days
    )


RETENTION_IMPACT_SQL = f"""
SELECT hivetable, count(*) AS n_days, count(*) FILTER (load_date < '2024-02-24') AS n_expired_days,
    (sum(n_bytes) FILTER (load_date < '2024-02-24'))::BIGINT AS n_expired_bytes,
    n_days = n_expired_days AS left_empty
FROM ({_SNAPSHOT_SIZES_SQL})
GROUP BY hivetable
HAVING n_expired_days > 0
"""
