"""String helpers for names, name lists and dates in the control table, the ledger and paths."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    collect_list,
    concat,
    isnotnull,
    lit,
    lpad,
    rlike,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

# Matches a yyyy-MM-dd date. Excludes year zero, which is invalid although Spark accepts it.
DAY_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, matching how the catalog compares names."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Few names contain uppercase letters, and the regex check is much cheaper than `translate`.
    return coalesce(when(rlike(text, lit("[A-Z]")), lowercased), text)


def qualified_table_name(database: Column | str, table: Column | str) -> Column:
    """Return `database.table`, or null if either part is null."""
    return concat(database, lit("."), table)


def split_names(text: Column | str) -> Column:
    """Split a comma-separated list of names, trimming spaces and dropping empty entries."""
    return array_remove(split(trim(coalesce(text, lit(""))), " *, *"), "")


def concat_ordered_names(position_col: str, name_col: str) -> Column:
    """Aggregate column names into a comma-separated string, ordered by `position_col`.

    Null positions are skipped and ties are broken by name. The size of the collected list is
    bounded by the number of columns in one table.
    """
    names = collect_list(when(isnotnull(position_col), struct(position_col, name_col)))
    return array_join(sort_array(names)[name_col], ",")


def format_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour and format it as `yyyy-MM-dd HH:00:00`.

    Avoids `date_format`, which converts a TIMESTAMP_NTZ through the session time zone and so
    shifts values that fall in a daylight saving gap.
    """
    hour = lpad(F.hour(timestamp).cast("string"), 2, "0")
    return concat(timestamp.cast("date").cast("string"), lit(" "), hour, lit(":00:00"))
