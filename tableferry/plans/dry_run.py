"""Report what the next load would do for every configured source, without running it.

The inputs are the control table and these metadata exports:

    source_columns       msl_dbase, msl_table, column_name, ordinal_position, data_type
    source_declarations  msl_dbase, msl_table, column_name, column_type, key_position
    target_columns       hv_dbase, hv_table, column_name, data_type, partition_level
    catalog_partitions   hv_dbase, hv_table, partition_name, partition_location
    warehouse_files      file_path, size_bytes, modified_at

Column names are unique per table in each export. Unless stated otherwise, names must match
exactly, as they do in a load.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tableferry.functions.files import parent_folder, normalize_table_path, table_folder
from tableferry.functions.text import (
    ascii_lower,
    qualified_table_name,
    concat_ordered_names,
)
from tableferry.operators.groups import join_lookup, with_group_totals
from tableferry.plans.control import (
    LAYOUT_COLUMNS,
    SOURCE_KEY,
    TARGET_KEY,
    configured_columns,
    is_usable,
    get_latest_control_rows,
    with_layout,
    with_source_compatibility,
)
from tableferry.plans.schema import common_type_name
from tableferry.sources.native_types import INTEGER_TYPES

_COLUMN_KEY = [*TARGET_KEY, "column_name"]


def plan_next_actions(
    control: DataFrame, source_columns: DataFrame, target_columns: DataFrame
) -> DataFrame:
    """Return the next `action` (such as create, reload or evolve) and `new_columns` per source."""
    action = (
        when(isnull("column_name"), "no_source")
        .when(isnull("n_data_columns"), "create")
        .otherwise("evolve")
    )
    unmatched_df = (
        _source_columns_in_targets(control, source_columns, target_columns)
        .filter(isnull("is_data"))
        .groupBy("msl_table", action.alias("action"))
        .agg(concat_ordered_names("ordinal_position", "column_name").alias("names"))
    )
    return (
        get_latest_control_rows(control, [])
        .join(unmatched_df, "msl_table", "left")
        .select(
            "msl_table",
            "control_id",
            coalesce("action", lit("reload")).alias("action"),
            when(col("action") == "evolve", col("names")).alias("new_columns"),
        )
    )


def detect_schema_drift(
    control: DataFrame, source_columns: DataFrame, target_columns: DataFrame
) -> DataFrame:
    """Return every column that was `added`, `dropped` or `retyped` between a source and its target.

    The target's load-date column is not reported. `case_only` flags names that differ only in case
    between source and target.
    """
    in_source = isnotnull("source_type")
    in_target = isnotnull("target_type")
    drift = (
        when(~in_target, "added")
        .when(~in_source, "dropped")
        .when(col("source_type") != col("target_type"), "retyped")
    )
    name_window = Window.partitionBy("msl_table", ascii_lower("column_name"))
    on_both_sides = bool_or(in_source).over(name_window) & bool_or(in_target).over(
        name_window
    )
    return (
        _paired_columns(control, source_columns, target_columns)
        .withColumns(
            {"drift": drift, "case_only": (in_source != in_target) & on_both_sides}
        )
        .filter(isnotnull("drift") & (in_source | ~col("is_load_date")))
        .select(
            "msl_table",
            "column_name",
            "drift",
            "source_type",
            "target_type",
            "case_only",
        )
    )


def plan_type_changes(
    control: DataFrame, source_columns: DataFrame, target_columns: DataFrame
) -> DataFrame:
    """Report how the next load handles each column whose source and target types differ.

    The `outcome` is `invalid_control` if the load will not run, `rebuild` if new columns or a new
    layout already require a rebuild, and otherwise `retype`: a reload with the source type. A
    target that retains history uses the `common_type` instead, and rejects the load if there is
    none. A source column replaced by the load date is never stored and is not reported.
    """
    fields = collect_list(struct("column_name", "data_type"))
    source_schemas = source_columns.groupBy(*SOURCE_KEY).agg(fields.alias("source"))
    partition_columns = concat_ordered_names("partition_level", "column_name")
    target_schemas = (
        target_columns.dropna(subset=TARGET_KEY)
        .groupBy(*TARGET_KEY)
        .agg(fields.alias("target"), partition_columns.alias("actual_columns"))
    )
    load_date_column = lower(get("added", 0))
    stored_fields = F.filter(
        "source",
        lambda field: ~lower(field["column_name"]).eqNullSafe(load_date_column),
    )
    new_columns = array_except(
        array_compact(stored_fields["column_name"]), "target.column_name"
    )
    needs_rebuild = (array_size(new_columns) > 0) | (
        configured_columns() != col("actual_columns")
    )
    outcome = when(~col("usable"), "invalid_control").when(needs_rebuild, "rebuild")
    # Force sort-merge joins. Metadata for millions of columns compresses to a few megabytes, so
    # Spark would broadcast it based on file size and run out of memory once it is decompressed.
    table_mappings = (
        with_layout(get_latest_control_rows(control))
        .join(source_schemas.hint("merge"), SOURCE_KEY)
        .withColumn("usable", is_usable(array_compact("source.column_name")))
    )
    return (
        join_lookup(table_mappings, target_schemas.hint("merge"), TARGET_KEY, "inner")
        .select("*", inline(_retyped_fields(stored_fields, col("target"))))
        .withColumn("outcome", outcome.otherwise("retype"))
        .withColumn(
            "common_type", common_type_name(col("source_type"), col("target_type"))
        )
        .select(
            "msl_table",
            "column_name",
            "source_type",
            "target_type",
            "common_type",
            "outcome",
        )
    )


def plan_source_reads(declarations: DataFrame) -> DataFrame:
    """Return each source table's `key_columns` and whether it can be read in parallel key ranges.

    The `status` is `ranges` if the first key column is an integer, which becomes the
    `split_column`, and otherwise `other_key` or `no_key`.
    """
    base_type = lower(regexp_extract("column_type", "^[A-Za-z]*", 0))
    key_field = struct(
        "key_position",
        "column_name",
        base_type.isin(*INTEGER_TYPES).alias("is_integer"),
    )
    first_key_field = F.min(when(isnotnull("key_position"), key_field))
    status = when(first_key_field.isNull(), "no_key").when(
        first_key_field["is_integer"], "ranges"
    )
    key_columns = when(
        first_key_field.isNotNull(), concat_ordered_names("key_position", "column_name")
    )
    return declarations.groupBy(*SOURCE_KEY).agg(
        key_columns.alias("key_columns"),
        status.otherwise("other_key").alias("status"),
        when(first_key_field["is_integer"], first_key_field["column_name"]).alias(
            "split_column"
        ),
    )


def find_layout_mismatches(control: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Return existing targets whose partition columns do not match their control row."""
    partition_columns = concat_ordered_names("partition_level", "column_name")
    actual_layouts = target_columns.groupBy(*TARGET_KEY).agg(
        partition_columns.alias("actual_columns")
    )
    table_mappings = with_layout(
        get_latest_control_rows(control, [*TARGET_KEY, *LAYOUT_COLUMNS])
    )
    return (
        join_lookup(
            table_mappings.filter(isnotnull("layout")),
            actual_layouts,
            TARGET_KEY,
            "inner",
        )
        .select(
            "msl_table",
            qualified_table_name(*TARGET_KEY).alias("hivetable"),
            configured_columns().alias("configured_columns"),
            "actual_columns",
        )
        .filter("configured_columns != actual_columns")
    )


def find_target_conflicts(control: DataFrame) -> DataFrame:
    """Return sources that would overwrite the same target. Catalog names are case-insensitive."""
    table_mappings = (
        get_latest_control_rows(control, TARGET_KEY)
        .filter("hv_dbase != '' AND hv_table != ''")
        .select(
            "msl_table",
            "control_id",
            ascii_lower(qualified_table_name(*TARGET_KEY)).alias("hivetable"),
        )
    )
    aggregations = {"n_sources": (F.sum, lit(1))}
    return (
        with_group_totals(table_mappings, ["hivetable"], "msl_table", aggregations)
        .filter("n_sources > 1")
        .select(*table_mappings.columns, "n_sources")
    )


def find_stale_targets(
    control: DataFrame,
    source_columns: DataFrame,
    target_columns: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return catalog tables that are stale because no load writes to them.

    The `status` is the first that applies: `invalid_control` if an active control row references
    the table but is invalid, `source_gone` if its source is missing, `superseded` if only
    superseded rows reference it, and otherwise `unconfigured`. Names are compared
    case-insensitively, as in the catalog.
    """
    target_name = qualified_table_name(*TARGET_KEY).alias("name")
    load_status = (
        when(~col("usable"), "invalid_control")
        .when(isnull("source_names"), "source_gone")
        .otherwise("loaded")
    )
    table_references = (
        with_source_compatibility(get_latest_control_rows(control), source_columns)
        .select(target_name, load_status.alias("place"))
        .union(control.select(target_name, lit("superseded")))
        .union(target_columns.select(target_name, lit("catalog")))
        .union(ledger.select("hivetable", lit("ledger")))
    )

    def count_references(label: str) -> Column:
        return count_if(col("place") == label)

    statuses = ("loaded", "invalid_control", "source_gone", "superseded")
    cases = (when(count_references(name) > 0, name) for name in statuses)
    status = coalesce(*cases, lit("unconfigured"))
    return (
        table_references.groupBy(ascii_lower("name").alias("hivetable"))
        .agg(
            when(count_references("catalog") > 0, status).alias("status"),
            count_references("ledger").alias("n_ledger_rows"),
        )
        .filter("status != 'loaded'")
    )


def report_load_coverage(
    control: DataFrame, source_columns: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Report whether each source table exists, is configured, resolves by name and was loaded."""
    datasets = {
        "source": source_columns.select(*SOURCE_KEY),
        "control": control.select(*SOURCE_KEY),
        "winner": get_latest_control_rows(control, SOURCE_KEY).select(*SOURCE_KEY),
    }
    ledger_counts = ledger.groupBy("mysqltable").agg(count("*").alias("n_ledger_rows"))
    status = (
        when(col("source") == 0, "source_gone")
        .when(col("control") == 0, "unconfigured")
        .when(col("winner") == 0, "shadowed")
        .when(isnull("n_ledger_rows"), "never_loaded")
        .otherwise("loaded")
    )
    return (
        _count_keys_by_dataset(datasets, *SOURCE_KEY)
        .filter("msl_dbase IS NOT NULL AND msl_table IS NOT NULL")
        .join(
            ledger_counts,
            qualified_table_name(*SOURCE_KEY) == col("mysqltable"),
            "left",
        )
        .select(
            *SOURCE_KEY,
            status.alias("status"),
            zeroifnull("n_ledger_rows").alias("n_ledger_rows"),
        )
    )


def estimate_rebuild_losses(
    control: DataFrame,
    source_columns: DataFrame,
    target_columns: DataFrame,
    catalog_partitions: DataFrame,
    warehouse_files: DataFrame,
    warehouse_root: str,
) -> DataFrame:
    """Count the columns, partitions and files that each pending rebuild would discard.

    Args:
        warehouse_root: The warehouse directory as it appears in the `warehouse_files` paths.
    """
    rebuilds = (
        _source_columns_in_targets(control, source_columns, target_columns)
        .filter(isnotnull("column_name") & isnotnull("n_data_columns"))
        .groupBy("msl_table", *TARGET_KEY, "n_data_columns")
        .agg(
            count_if(isnull("is_data")).alias("n_new_columns"),
            (col("n_data_columns") - count_if("is_data")).alias("n_lost_columns"),
        )
        .filter("n_new_columns > 0")
    )
    partition_counts = catalog_partitions.groupBy(*TARGET_KEY).agg(
        count("*").alias("n_partitions")
    )
    folder = table_folder(warehouse_root, *TARGET_KEY).alias("folder")
    rebuilds = join_lookup(rebuilds, partition_counts, TARGET_KEY, "left").select(
        "*", folder
    )
    storage_usage = _storage_usage_by_folder(warehouse_files, control.select(folder))
    return join_lookup(rebuilds, storage_usage, ["folder"], "left").select(
        "msl_table",
        qualified_table_name(*TARGET_KEY).alias("hivetable"),
        "n_new_columns",
        "n_lost_columns",
        *(
            zeroifnull(name).alias(name)
            for name in ("n_partitions", "n_files", "n_bytes")
        ),
    )


def _retyped_fields(source_fields: Column, target_fields: Column) -> Column:
    """Return the `column_name`, `source_type` and `target_type` of each type mismatch."""

    def find_type_mismatches(source_field: Column) -> Column:
        name = source_field["column_name"]
        source_type = source_field["data_type"]
        mismatches = F.filter(
            target_fields,
            lambda field: (field.column_name == name)
            & (field.data_type != source_type),
        )
        source_exprs = name.alias("column_name"), source_type.alias("source_type")
        return transform(
            mismatches,
            lambda field: struct(*source_exprs, field.data_type.alias("target_type")),
        )

    return flatten(transform(source_fields, find_type_mismatches))


def _count_keys_by_dataset(
    datasets: Mapping[str, DataFrame], *key: Column | str
) -> DataFrame:
    """Count each key's occurrences per dataset, using one aggregation instead of multiple joins."""
    tagged_dfs = (df.withColumn("_place", lit(name)) for name, df in datasets.items())
    counts = (count_if(col("_place") == name).alias(name) for name in datasets)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*key).agg(*counts)


def _source_columns_in_targets(
    control: DataFrame, source_columns: DataFrame, target_columns: DataFrame
) -> DataFrame:
    """Return one row per source name and `column_name`, which is null if the source is missing.

    `n_data_columns` is null if the target does not exist, and `is_data` is null if the target lacks
    the column. Other target columns are only counted, not joined to every source mapped to it.
    """
    is_data = isnull("partition_level")
    column_counts = target_columns.groupBy(*TARGET_KEY).agg(
        count_if(is_data).alias("n_data_columns")
    )
    return (
        join_lookup(
            get_latest_control_rows(control, ["msl_dbase", *TARGET_KEY]),
            column_counts,
            TARGET_KEY,
            "left",
        )
        .join(source_columns, SOURCE_KEY, "left")
        .join(
            target_columns.select(*_COLUMN_KEY, is_data.alias("is_data")),
            _COLUMN_KEY,
            "left",
        )
    )


def _paired_columns(
    control: DataFrame, source_columns: DataFrame, target_columns: DataFrame
) -> DataFrame:
    """Full outer join source and target columns by name, for mappings where both tables exist."""
    mapping_key = ["msl_table", *TARGET_KEY]
    table_mappings = get_latest_control_rows(
        control, ["msl_dbase", *TARGET_KEY, "hv_partition_add_column"]
    )
    is_partition = isnotnull("partition_level")
    is_load_date = is_partition & col("column_name").eqNullSafe(
        col("hv_partition_add_column")
    )

    def filter_mappings(metadata_df: DataFrame, key: list[str]) -> DataFrame:
        return join_lookup(
            table_mappings, metadata_df.select(*key).distinct(), key, "left_semi"
        )

    source_df = (
        filter_mappings(target_columns, TARGET_KEY)
        .join(source_columns, SOURCE_KEY)
        .select(*mapping_key, "column_name", col("data_type").alias("source_type"))
    )
    target_df = (
        filter_mappings(source_columns, SOURCE_KEY)
        .join(target_columns, TARGET_KEY)
        .select(
            *mapping_key,
            "column_name",
            col("data_type").alias("target_type"),
            is_load_date.alias("is_load_date"),
        )
    )
    return source_df.join(target_df, [*mapping_key, "column_name"], "full")


def _storage_usage_by_folder(files: DataFrame, target_folders: DataFrame) -> DataFrame:
    """Return `n_files` and `n_bytes` under each `folder`, down to the deepest of `target_folders`.

    This is the depth of a table directory, unless a name in the control table contains a slash.
    """
    depth = array_size(split("folder", "/"))
    max_depth = target_folders.agg(F.max(depth)).scalar()

    def truncate_path(folder: Column, n_levels: Column) -> Column:
        return call_function("substring_index", folder, lit("/"), n_levels).alias(
            "folder"
        )

    return (
        files.select(
            truncate_path(parent_folder(normalize_table_path("file_path")), max_depth),
            "size_bytes",
        )
        .groupBy("folder")
        .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
        .withColumn("n_levels", explode(sequence(lit(1), depth)))
        .groupBy(truncate_path(col("folder"), col("n_levels")))
        .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    )
