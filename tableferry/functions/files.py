"""Column expressions for warehouse file listings."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_replace,
    substring_index,
)

# Target data file size: one HDFS block.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Matches the suffix that `new_alternate_folder` appends to a table's path.
_ALTERNATE_SUFFIX = "__tableferry_v[0-9a-f]{8}"


def new_alternate_folder(default_path: str) -> str:
    """Return a unique table path for use while `default_path` still holds the old snapshot."""
    return f"{default_path}__tableferry_v{uuid4().hex[:8]}"


def normalize_table_path(path: Column | str) -> Column:
    """Strip the alternate-folder suffix from the table directory in `path`."""
    return regexp_replace(path, f"{_ALTERNATE_SUFFIX}/", "/")


def is_data_file(path: Column) -> Column:
    """Return whether `path` is an absolute Parquet file path with no hidden components."""
    is_hidden = path.contains("/_") | path.contains("/.")
    return path.startswith("/") & path.endswith(".parquet") & ~is_hidden


def parent_folder(path: Column) -> Column:
    """Return the parent directory of `path` (everything before the last slash)."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def table_folder(root: str, database: Column | str, table: Column | str) -> Column:
    """Return the location of a managed table under the warehouse directory `root`."""
    return concat(lit(f"{root}/"), database, lit(".db/"), table)


def table_folder_pattern(root: str) -> str:
    """Return a regex that captures the database and table from paths under a table directory."""
    return rf"^{re.escape(root)}/([^/]+)\.db/([^/]+?)(?:{_ALTERNATE_SUFFIX})?/"


def target_file_count(
    n_bytes: Column, max_files: int, file_bytes: int = TARGET_FILE_BYTES
) -> Column:
    """Return the number of files needed for `n_bytes`, clamped between 1 and `max_files`."""
    return greatest(least(ceil(n_bytes / file_bytes), lit(max_files)), lit(1)).cast(
        "int"
    )
