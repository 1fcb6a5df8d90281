"""Validation and dry-run jobs covering the entire control table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.school import WAREHOUSE_ROOT
from tableferry.jobs.sql_parts import (
    CONTROL_LISTS_SQL,
    LATEST_CONTROL_ROWS_SQL,
    ascii_lower_sql,
)
from tableferry.plans import control, dry_run
from tableferry.sources.extracts import read_extract, read_extracts

_CONTROL_AND_SCHEMAS = ("load_control", "source_columns", "target_columns")


def control_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source name to the control row, JDBC URL and target that a load would use."""
    return control.resolve_sources(read_extract(spark, data_dir, "load_control"))


RESOLVED_SOURCES_SQL = """
SELECT msl_table, count(*) OVER by_name AS n_control_rows, control_id,
    msl_dbase || '.' || msl_table AS mysqltable, hv_dbase || '.' || hv_table AS hivetable,
    'jdbc:mysql://' || msl_host || ':3306/' || msl_dbase || '?characterEncoding=utf-8' AS source_url
FROM load_control
WHERE msl_table IS NOT NULL
WINDOW by_name AS (PARTITION BY msl_table)
QUALIFY control_id = max(control_id) OVER by_name
"""


def partition_layout_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target partition layout from each control row's flags and column lists."""
    return control.layout_plan(read_extract(spark, data_dir, "load_control"))


CONFIGURED_LAYOUTS_SQL = f"""
SELECT control_id,
    CASE WHEN unpartitioned THEN 'none'
         WHEN uses_added AND len(added) <> 1 OR uses_existing AND len(existing) = 0 THEN 'invalid'
         WHEN uses_added AND uses_existing THEN 'both'
         WHEN uses_added THEN 'add'
         WHEN uses_existing THEN 'notadd'
         ELSE 'invalid' END AS layout,
    if(layout = 'invalid', NULL, coalesce(array_to_string(used, ','), '')) AS partition_columns
FROM ({CONTROL_LISTS_SQL})
"""


def control_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all control table problems that would cause a load to fail or ignore a row."""
    return control.find_control_problems(
        *read_extracts(spark, data_dir, "load_control", "source_columns")
    )


_SOURCE_NAMES_SQL = """
SELECT msl_dbase, msl_table,
    list(column_name ORDER BY ordinal_position, column_name) AS source_names
FROM source_columns
GROUP BY ALL
"""

_TARGET_NAMES_SQL = """
SELECT hv_dbase, hv_table, list(column_name) AS target_names,
    coalesce(list(column_name ORDER BY partition_level, column_name)
             FILTER (partition_level IS NOT NULL), []) AS partition_names
FROM target_columns
GROUP BY ALL
"""

_ROUTES_SQL = f"""
SELECT *, [name FOR name IN source_names IF NOT list_contains(target_names, name)] AS new_names
FROM ({LATEST_CONTROL_ROWS_SQL})
    LEFT JOIN ({_SOURCE_NAMES_SQL}) USING (msl_dbase, msl_table)
    LEFT JOIN ({_TARGET_NAMES_SQL}) USING (hv_dbase, hv_table)
"""

CONTROL_PROBLEMS_SQL = f"""
WITH control AS (
    SELECT *, max(control_id) OVER (PARTITION BY msl_table) AS last_id
    FROM ({CONTROL_LISTS_SQL}) LEFT JOIN ({_SOURCE_NAMES_SQL}) USING (msl_dbase, msl_table)
)
SELECT control_id, 'missing_field' AS problem FROM control
WHERE ('' NOT IN (msl_dbase, msl_table, msl_host, msl_user, hv_dbase, hv_table)) IS NOT TRUE
UNION ALL
SELECT control_id, 'bad_flag' FROM control WHERE NOT (unpartitioned OR uses_added OR uses_existing)
UNION ALL
SELECT control_id, 'bad_added_list' FROM control WHERE uses_added AND len(added) <> 1
UNION ALL
SELECT control_id, 'bad_existing_list' FROM control
WHERE uses_existing AND (len(existing) = 0 OR list_unique(existing) < len(existing))
UNION ALL
SELECT control_id, 'unknown_column' FROM control
WHERE uses_existing AND NOT list_has_all(source_names, existing)
UNION ALL
SELECT control_id, 'superseded' FROM control WHERE msl_table IS NOT NULL AND control_id < last_id
"""


def load_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source's next load will create, reload or rebuild the target."""
    return dry_run.plan_next_actions(
        *read_extracts(spark, data_dir, *_CONTROL_AND_SCHEMAS)
    )


NEXT_ACTIONS_SQL = f"""
SELECT msl_table, control_id,
    CASE WHEN source_names IS NULL THEN 'no_source' WHEN target_names IS NULL THEN 'create'
         WHEN len(new_names) > 0 THEN 'evolve' ELSE 'reload' END AS action,
    if(action = 'evolve', array_to_string(new_names, ','), NULL) AS new_columns
FROM ({_ROUTES_SQL})
"""


def source_read_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each source's primary key supports parallel range reads."""
    return dry_run.plan_source_reads(
        read_extract(spark, data_dir, "source_declarations")
    )


SOURCE_KEYS_SQL = """
SELECT msl_dbase, msl_table, array_to_string([part.name FOR part IN key], ',') AS key_columns,
    CASE WHEN key IS NULL THEN 'no_key'
         WHEN lower(regexp_extract(key[1].type, '^[A-Za-z]+'))
             IN ('tinyint', 'smallint', 'mediumint', 'int', 'integer', 'bigint') THEN 'ranges'
         ELSE 'other_key' END AS status,
    if(status = 'ranges', key[1].name, NULL) AS split_column
FROM (
    SELECT msl_dbase, msl_table,
        list({'name': column_name, 'type': column_type} ORDER BY key_position, column_name)
            FILTER (key_position IS NOT NULL) AS key
    FROM source_declarations
    GROUP BY ALL
)
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between each source and its target."""
    return dry_run.detect_schema_drift(
        *read_extracts(spark, data_dir, *_CONTROL_AND_SCHEMAS)
    )


COLUMN_DRIFT_SQL = f"""
WITH names AS (
    SELECT *, unnest(list_distinct(list_concat(source_names, target_names))) AS column_name
    FROM ({_ROUTES_SQL})
    WHERE source_names IS NOT NULL AND target_names IS NOT NULL
)
SELECT msl_table, column_name,
    CASE WHEN target.data_type IS NULL THEN 'added' WHEN source.data_type IS NULL THEN 'dropped'
         ELSE 'retyped' END AS drift,
    source.data_type AS source_type, target.data_type AS target_type,
    drift <> 'retyped' AND list_contains(
        [{ascii_lower_sql("name")} FOR name IN if(drift = 'added', target_names, source_names)],
        {ascii_lower_sql("column_name")}) AS case_only
FROM names
    LEFT JOIN source_columns source USING (msl_dbase, msl_table, column_name)
    LEFT JOIN target_columns target USING (hv_dbase, hv_table, column_name)
WHERE source.data_type IS DISTINCT FROM target.data_type
    AND NOT (source.data_type IS NULL AND partition_level IS NOT NULL
             AND column_name IS NOT DISTINCT FROM hv_partition_add_column)
"""


def type_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next load's action and a history table's common type for each type change."""
    return dry_run.plan_type_changes(
        *read_extracts(spark, data_dir, *_CONTROL_AND_SCHEMAS)
    )


_VALIDATED_ROUTES_SQL = rf"""
SELECT *, [lower(name) FOR name IN used] AS levels, coalesce(
    '' NOT IN (msl_table, msl_host, msl_user)
    AND regexp_full_match(msl_dbase || ' ' || hv_dbase || ' ' || hv_table, '\w+ \w+ \w+')
    AND (unpartitioned OR uses_added OR uses_existing)
    AND (NOT uses_added OR len(added) = 1)
    AND (NOT uses_existing
         OR len(existing) > 0 AND list_has_all(source_names, existing) IS NOT FALSE)
    AND list_unique(levels) = len(levels)
    AND list_has_all(levels, [lower(name) FOR name IN source_names]) IS NOT TRUE, false) AS usable
FROM ({CONTROL_LISTS_SQL}) LEFT JOIN ({_SOURCE_NAMES_SQL}) USING (msl_dbase, msl_table)
WHERE control_id IN (SELECT control_id FROM ({LATEST_CONTROL_ROWS_SQL}))
"""

TYPE_CHANGE_OUTCOMES_SQL = f"""
WITH types(name, rank, whole, fraction) AS (
    VALUES ('tinyint', 1, 3, 0), ('smallint', 2, 5, 0), ('int', 3, 10, 0), ('bigint', 4, 19, 0)
    UNION ALL
    SELECT 'decimal(' || p || ',' || s || ')', NULL, p - s, s
    FROM range(1, 39) precisions(p), range(39) scales(s)
    WHERE s <= p
), changed AS (
    SELECT msl_table, column_name, source.data_type AS source_type, target.data_type AS target_type,
        CASE WHEN NOT usable THEN 'invalid_control'
             WHEN used <> partition_names OR NOT list_has_all(target_names, [
                 name FOR name IN source_names IF lower(name) IS DISTINCT FROM load_date
             ]) THEN 'rebuild'
             ELSE 'retype' END AS outcome
    FROM (SELECT *, if(uses_added, lower(added[1]), NULL) AS load_date FROM ({_VALIDATED_ROUTES_SQL}))
        JOIN ({_TARGET_NAMES_SQL}) USING (hv_dbase, hv_table)
        JOIN source_columns source USING (msl_dbase, msl_table)
        JOIN target_columns target USING (hv_dbase, hv_table, column_name)
    WHERE source_type <> target_type AND lower(column_name) IS DISTINCT FROM load_date
)
SELECT changed.* EXCLUDE (outcome),
    CASE WHEN a.rank > b.rank THEN a.name WHEN a.rank < b.rank THEN b.name
         WHEN list_has_all(['tinyint', 'smallint', 'int', 'float', 'double'],
                           [source_type, target_type]) THEN 'double'
         WHEN a.name <> b.name THEN wide.name END AS common_type,
    outcome
FROM changed
    LEFT JOIN types a ON a.name = source_type
    LEFT JOIN types b ON b.name = target_type
    LEFT JOIN types wide ON wide.rank IS NULL AND wide.whole = greatest(a.whole, b.whole)
        AND wide.fraction = greatest(a.fraction, b.fraction)
"""


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets whose partition columns differ from those in their current control row."""
    tables = read_extracts(spark, data_dir, "load_control", "target_columns")
    return dry_run.find_layout_mismatches(*tables)


LAYOUT_MISMATCHES_SQL = f"""
SELECT msl_table, hv_dbase || '.' || hv_table AS hivetable,
    coalesce(array_to_string(used, ','), '') AS configured_columns,
    coalesce(array_to_string(partition_names, ','), '') AS actual_columns
FROM ({CONTROL_LISTS_SQL}) JOIN ({_TARGET_NAMES_SQL}) USING (hv_dbase, hv_table)
WHERE control_id IN (SELECT control_id FROM ({LATEST_CONTROL_ROWS_SQL}))
    AND (unpartitioned OR uses_added OR uses_existing)
    AND configured_columns <> actual_columns
"""


def target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that are configured to load the same target and would overwrite each other."""
    return dry_run.find_target_conflicts(read_extract(spark, data_dir, "load_control"))


SHARED_TARGETS_SQL = f"""
SELECT msl_table, control_id, {ascii_lower_sql("hv_dbase || '.' || hv_table")} AS hivetable,
    count(*) OVER (PARTITION BY hivetable) AS n_sources
FROM ({LATEST_CONTROL_ROWS_SQL})
WHERE hv_dbase <> '' AND hv_table <> ''
QUALIFY n_sources > 1
"""


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source table is configured, resolves by name and has ever been loaded."""
    tables = read_extracts(
        spark, data_dir, "load_control", "source_columns", "load_ledger"
    )
    return dry_run.report_load_coverage(*tables)


SOURCE_COVERAGE_SQL = f"""
WITH sources AS (
    SELECT msl_dbase AS db, msl_table AS name FROM source_columns
    UNION
    SELECT msl_dbase, msl_table FROM load_control
), counted AS (
    SELECT *, (SELECT count(*) FROM load_ledger WHERE mysqltable = db || '.' || name) AS n_rows
    FROM sources
    WHERE db IS NOT NULL AND name IS NOT NULL
)
SELECT db AS msl_dbase, name AS msl_table,
    CASE
        WHEN NOT EXISTS (FROM source_columns t WHERE t.msl_dbase = db AND t.msl_table = name)
            THEN 'source_gone'
        WHEN NOT EXISTS (FROM load_control t WHERE t.msl_dbase = db AND t.msl_table = name)
            THEN 'unconfigured'
        WHEN NOT EXISTS (FROM ({LATEST_CONTROL_ROWS_SQL}) t WHERE t.msl_dbase = db AND t.msl_table = name)
            THEN 'shadowed'
        WHEN n_rows = 0 THEN 'never_loaded'
        ELSE 'loaded'
    END AS status,
    n_rows AS n_ledger_rows
FROM counted
"""


def unloaded_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse tables that are no longer loaded or were never loaded."""
    tables = read_extracts(spark, data_dir, *_CONTROL_AND_SCHEMAS, "load_ledger")
    return dry_run.find_stale_targets(*tables)


_TARGET_NAME_SQL = ascii_lower_sql("hv_dbase || '.' || hv_table")

IDLE_TARGETS_SQL = f"""
WITH routes AS ({_VALIDATED_ROUTES_SQL})
SELECT name AS hivetable,
    CASE WHEN name IN (SELECT {_TARGET_NAME_SQL} FROM routes WHERE NOT usable)
             THEN 'invalid_control'
         WHEN name IN (SELECT {_TARGET_NAME_SQL} FROM routes) THEN 'source_gone'
         WHEN name IN (SELECT {_TARGET_NAME_SQL} FROM load_control) THEN 'superseded'
         ELSE 'unconfigured' END AS status,
    (SELECT count(*) FROM load_ledger past WHERE {ascii_lower_sql("past.hivetable")} = name)
        AS n_ledger_rows
FROM (
    SELECT {_TARGET_NAME_SQL} AS name FROM target_columns
    EXCEPT
    SELECT {_TARGET_NAME_SQL} FROM routes WHERE usable AND source_names IS NOT NULL
)
"""


def rebuild_impact(
    spark: SparkSession, data_dir: str, root: str = WAREHOUSE_ROOT
) -> DataFrame:
    """Report the columns, partitions and bytes that each pending rebuild would discard."""
    extract_names = (*_CONTROL_AND_SCHEMAS, "catalog_partitions", "warehouse_files")
    return dry_run.estimate_rebuild_losses(
        *read_extracts(spark, data_dir, *extract_names), root
    )


REBUILD_LOSSES_SQL = f"""
SELECT msl_table, hv_dbase || '.' || hv_table AS hivetable, len(new_names) AS n_new_columns,
    len([name FOR name IN target_names
         IF NOT list_contains(list_concat(source_names, partition_names), name)]) AS n_lost_columns,
    (SELECT count(*) FROM catalog_partitions listed
     WHERE listed.hv_dbase = route.hv_dbase AND listed.hv_table = route.hv_table) AS n_partitions,
    n_files, n_bytes
FROM (SELECT * FROM ({_ROUTES_SQL}) WHERE len(new_names) > 0) route, LATERAL (
    SELECT count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes
    FROM warehouse_files
    WHERE starts_with(file_path, '/user/hive/warehouse/' || hv_dbase || '.db/' || hv_table || '/')
)
"""
