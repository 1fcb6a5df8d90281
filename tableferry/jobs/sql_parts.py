"""SQL fragments shared by the jobs' DuckDB reference queries."""

# The latest control row for each source table, which is the one a load uses.
LATEST_CONTROL_ROWS_SQL = """
SELECT * FROM load_control
WHERE msl_table IS NOT NULL
QUALIFY control_id = max(control_id) OVER (PARTITION BY msl_table)
"""

# Control rows with both partition column lists parsed, plus flags for which lists apply.
CONTROL_LISTS_SQL = """
SELECT *,
    [trim(name, ' ') FOR name IN string_split(coalesce(hv_partition_add_column, ''), ',')
     IF trim(name, ' ') <> ''] AS added,
    [trim(name, ' ') FOR name IN string_split(coalesce(hv_partition_notadd_column, ''), ',')
     IF trim(name, ' ') <> ''] AS existing,
    coalesce(hv_partition_doornot = 'not', false) AS unpartitioned,
    coalesce(hv_partition_doornot = 'do' AND (hv_partition_column_union = 'true'
        OR hv_partition_column_union = 'false' AND hv_partition_choose = 'add'), false
    ) AS uses_added,
    coalesce(hv_partition_doornot = 'do' AND (hv_partition_column_union = 'true'
        OR hv_partition_column_union = 'false' AND hv_partition_choose = 'notadd'), false
    ) AS uses_existing,
    list_concat(if(uses_added, added, []), if(uses_existing, existing, [])) AS used
FROM load_control
"""

# Data files in the warehouse listing, each with its parent directory.
DATA_FILES_SQL = """
SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder
FROM warehouse_files
WHERE starts_with(file_path, '/') AND ends_with(file_path, '.parquet')
    AND NOT contains(file_path, '/_') AND NOT contains(file_path, '/.')
"""


def partition_sql(value: str) -> str:
    """Build a SQL expression that converts `value` to its Hive partition value."""
    return (
        f"coalesce(nullif(CAST({value} AS VARCHAR), ''), '__HIVE_DEFAULT_PARTITION__')"
    )


def ascii_lower_sql(expr: str) -> str:
    """Build a SQL expression that lowercases only the ASCII letters in `expr`."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def students_by_campus_sql(day: int) -> str:
    """Build a query for a day's campus-partitioned students, using all days' merged schema."""
    return f"""
    SELECT * REPLACE (nullif(campus, '') AS campus)
    FROM (
        FROM student_day1 WHERE false
        UNION ALL BY NAME FROM student_day3 WHERE false
        UNION ALL BY NAME FROM student_day{day}
    )
    """
