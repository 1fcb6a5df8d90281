"""Parse and validate the control table, which maps sources to targets and partition layouts.

A load looks up its row by `msl_table` alone, using the latest row if there are several. Three
flags select from two comma-separated lists of partition columns:

    hv_partition_doornot   hv_partition_column_union   hv_partition_choose   layout
    not                                                                      none
    do                     true                                              both
    do                     false                       add                   add
    do                     false                       notadd                notadd

`add` uses the added list (`hv_partition_add_column`), which names the load-date column. `notadd`
uses the existing list (`hv_partition_notadd_column`) of source columns. `both` uses the two in
that order. The rule is defined in a single expression to keep loads and audits consistent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    forall,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    max_by,
    rlike,
    split,
    struct,
    when,
    zeroifnull,
)

from tableferry.errors import ControlError
from tableferry.functions.text import qualified_table_name, split_names
from tableferry.plans.spec import Layout

CONTROL_COLUMNS = (
    "msl_dbase",
    "msl_table",
    "msl_user",
    "msl_passwd",
    "msl_host",
    "hv_dbase",
    "hv_table",
    "hv_partition_doornot",
    "hv_partition_choose",
    "hv_partition_notadd_column",
    "hv_partition_add_column",
    "hv_partition_column_union",
)

LAYOUT_COLUMNS = [name for name in CONTROL_COLUMNS if name.startswith("hv_partition_")]
SOURCE_KEY = ["msl_dbase", "msl_table"]
TARGET_KEY = ["hv_dbase", "hv_table"]

# JDBC URL template, formatted with the source host and database.
SOURCE_URL = "jdbc:mysql://%s:3306/%s?characterEncoding=utf-8"

# The source that is loaded when no name is given.
DEFAULT_SOURCE = "event"

_REQUIRED_FIELDS = (*SOURCE_KEY, "msl_host", "msl_user", *TARGET_KEY)

_PLAIN_NAME = re.compile(r"[A-Za-z0-9_]+")


@dataclass(frozen=True)
class ControlRow:
    """The control row for one source. Column lists not selected by the flags are `None`."""

    source_database: str | None
    source_table: str
    host: str | None
    user: str | None
    password: str | None = field(repr=False)
    target_database: str | None
    target_table: str | None
    layout_name: str | None
    added: Sequence[str] | None
    existing: Sequence[str] | None

    @property
    def source(self) -> str:
        """The source as `database.table`."""
        return f"{self.source_database}.{self.source_table}"

    @property
    def target(self) -> str:
        """The target as `database.table`."""
        return f"{self.target_database}.{self.target_table}"

    @property
    def layout(self) -> Layout:
        """The configured partition layout. Only meaningful if `check` passes."""
        return Layout(tuple(self.existing or ()), self.added[0] if self.added else None)

    def check(self) -> None:
        """Validate the row without accessing the source, raising `ControlError` if invalid."""
        for name in (self.source_database, self.target_database, self.target_table):
            if not _PLAIN_NAME.fullmatch(name or ""):
                raise ControlError(f"{name!r} is not a usable database or table name")
        if self.layout_name is None:
            raise ControlError(
                "the partition flags must be do/not, true/false and add/notadd"
            )
        if self.added is not None and len(self.added) != 1:
            raise ControlError(
                f"exactly one load-date column can be added, not {self.added}"
            )
        if self.existing is not None and not self.existing:
            raise ControlError("the list of source columns to partition by is empty")


def find_control_rows(
    control: DataFrame, table_names: Sequence[str]
) -> list[ControlRow]:
    """Return the latest control row, if any, for each of `table_names`, ordered by `control_id`."""
    latest_df = with_layout(
        get_latest_control_rows(control.filter(col("msl_table").isin(*table_names)))
    ).select(
        "control_id",
        *SOURCE_KEY,
        "msl_host",
        "msl_user",
        "msl_passwd",
        *TARGET_KEY,
        "layout",
        "added",
        "existing",
    )
    return [ControlRow(*values) for _, *values in sorted(latest_df.collect())]


def get_latest_control_rows(
    control: DataFrame, columns: Sequence[str] = CONTROL_COLUMNS
) -> DataFrame:
    """Return `n_control_rows` and the latest row's `control_id` and `columns` per `msl_table`."""
    value_columns = [name for name in columns if name != "msl_table"]
    return (
        control.filter(isnotnull("msl_table"))
        .groupBy("msl_table")
        .agg(
            count("*").alias("n_control_rows"),
            max_by(struct("control_id", *value_columns), "control_id").alias("winner"),
        )
        .select("msl_table", "n_control_rows", "winner.*")
    )


def with_layout(control: DataFrame) -> DataFrame:
    """Add `layout` (null for unknown flags) and `added` and `existing` lists (null if unused)."""
    is_partitioned = col("hv_partition_doornot") == "do"
    union_flag = col("hv_partition_column_union")
    choice_flag = col("hv_partition_choose")
    layout = (
        when(col("hv_partition_doornot") == "not", "none")
        .when(is_partitioned & (union_flag == "true"), "both")
        .when(
            is_partitioned
            & (union_flag == "false")
            & choice_flag.isin("add", "notadd"),
            choice_flag,
        )
    )

    def parse_list_if_used(layout_name: str, list_column: str) -> Column:
        return when(col("layout").isin(layout_name, "both"), split_names(list_column))

    return control.withColumn("layout", layout).withColumns(
        {
            "added": parse_list_if_used("add", "hv_partition_add_column"),
            "existing": parse_list_if_used("notadd", "hv_partition_notadd_column"),
        }
    )


def configured_columns() -> Column:
    """Return the configured partition columns, comma-separated. Requires `with_layout`."""
    return concat_ws(",", "added", "existing")


def resolve_sources(control: DataFrame) -> DataFrame:
    """Resolve each source name to its tables and JDBC URL. Credentials are never read."""
    return get_latest_control_rows(
        control, ["msl_dbase", "msl_host", *TARGET_KEY]
    ).select(
        "msl_table",
        "n_control_rows",
        "control_id",
        qualified_table_name(*SOURCE_KEY).alias("mysqltable"),
        qualified_table_name(*TARGET_KEY).alias("hivetable"),
        when(
            isnotnull("msl_host") & isnotnull("msl_dbase"),
            format_string(SOURCE_URL, "msl_host", "msl_dbase"),
        ).alias("source_url"),
    )


def layout_plan(control: DataFrame) -> DataFrame:
    """Return each control row's `layout` (`invalid` if misconfigured) and `partition_columns`."""
    is_invalid = (
        isnull("layout") | (array_size("added") != 1) | (array_size("existing") == 0)
    )
    return with_layout(control).select(
        "control_id",
        when(is_invalid, "invalid").otherwise(col("layout")).alias("layout"),
        when(is_invalid, None)
        .otherwise(configured_columns())
        .alias("partition_columns"),
    )


def with_source_compatibility(
    latest_df: DataFrame, source_columns: DataFrame
) -> DataFrame:
    """Add the `with_layout` columns, `source_names` and a `usable` flag to the latest control rows.

    If the source is missing, `source_names` is null and only the row's own fields are validated.
    """
    source_schemas = source_columns.groupBy(*SOURCE_KEY).agg(
        collect_list("column_name").alias("source_names")
    )
    latest_df = with_layout(latest_df).join(source_schemas, SOURCE_KEY, "left")
    return latest_df.withColumn("usable", is_usable(col("source_names")))


def is_usable(column_names: Column) -> Column:
    """Return whether the row is valid for its source's `column_names`. Requires `with_layout`."""
    partition_columns = array_remove(split(lower(configured_columns()), ","), "")
    identifier_pattern = lit(rf"^{_PLAIN_NAME.pattern}\z")
    violations = [
        *(zeroifnull(length(name)) == 0 for name in _REQUIRED_FIELDS),
        *(~rlike(name, identifier_pattern) for name in ("msl_dbase", *TARGET_KEY)),
        isnull("layout"),
        array_size("added") != 1,
        array_size("existing") == 0,
        array_distinct(partition_columns) != partition_columns,
        array_size(array_except("existing", column_names)) > 0,
        forall(
            column_names, lambda name: array_contains(partition_columns, lower(name))
        ),
    ]
    return ~greatest(*violations)


def find_control_problems(control: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Return each `control_id` and `problem` that would make a load fail or ignore the row."""
    layout_df = with_layout(control)
    existing = col("existing")
    has_duplicates = array_distinct(existing) != existing
    violations = {
        "missing_field": least(*(zeroifnull(length(name)) for name in _REQUIRED_FIELDS))
        == 0,
        "bad_flag": isnull("layout"),
        "bad_added_list": array_size("added") != 1,
        "bad_existing_list": (array_size(existing) == 0) | has_duplicates,
    }
    problems = array(*(when(condition, name) for name, condition in violations.items()))
    invalid_fields_df = layout_df.select(
        "control_id", explode(problems).alias("problem")
    ).dropna()

    unknown_column_df = (
        layout_df.select(
            "control_id", *SOURCE_KEY, explode(existing).alias("column_name")
        )
        .join(source_columns, [*SOURCE_KEY, "column_name"], "left_anti")
        .join(source_columns.select(*SOURCE_KEY).distinct(), SOURCE_KEY, "left_semi")
        .select("control_id", lit("unknown_column"))
        .distinct()
    )
    # Join on the unique id to avoid skew from a table name that many rows may share.
    superseded_df = (
        control.filter(isnotnull("msl_table"))
        .join(get_latest_control_rows(control, []), "control_id", "left_anti")
        .select("control_id", lit("superseded"))
    )
    return invalid_fields_df.union(unknown_column_df).union(superseded_df)
