"""Replace an entire table while keeping it readable.

New data is written to a separate directory through a helper table, and a single catalog update
then points the table at that directory. No files are moved, so nothing is copied on an object
store. The old table is dropped afterwards. There are three helper tables:

    staged      the new table, until it is swapped in
    retired     the old table, until it is dropped
    previous    the old table, if it is retained for rollback

Helper tables are external, so dropping one manually deletes no data. Recovery infers the progress
of an interrupted rebuild from which helpers exist and whether they share the table's location.

A Hive metastore cannot atomically change a table's columns, layout or format. Such a rebuild
requires two renames there, and the table name does not exist between them. On error the old table
is restored immediately; if the process is killed between the renames, the next operation on the
table restores it.

Only one rebuild of a table may run at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tableferry.catalog.properties import UNDOABLE_RUN
from tableferry.catalog.table import Table, TableInfo
from tableferry.errors import LoadError
from tableferry.functions.files import new_alternate_folder
from tableferry.storage import StoragePath

# Validates the staged data before it is visible to readers. Raises to abort the rebuild.
SnapshotCheck = Callable[[DataFrame], None]


def rebuild(
    table: Table,
    df: DataFrame,
    partition_columns: Sequence[str],
    properties: Mapping[str, str] | None = None,
    *,
    check: SnapshotCheck | None = None,
    adopt: bool = False,
) -> None:
    """Create or replace `table` from `df` as a managed Parquet table with the given partitioning.

    `df` must already be repartitioned for the write, and may read from `table` itself. The table's
    properties and comment are preserved, and new `properties` are published together with the data.

    Args:
        adopt: Whether an external table may be replaced. Its original files are left in place.
    """
    info = table.describe(any_format=True) if table.exists() else None
    if info and not (info.managed or adopt):
        raise LoadError(
            f"{table.identifier} is external; only a full load takes it over"
        )
    properties = {
        **(info.properties if info else {}),
        UNDOABLE_RUN: "",
        **(properties or {}),
    }
    staged = table.companion("staged")
    with _recover_on_exit(table):
        staged.create(df.schema, partition_columns, properties)
        staged.entry.relocate(
            _find_available_folder(table, info, _remove_new_folder(staged))
        )
        staged.overwrite(df)
        if check:
            check(staged.read())
        _swap_table(table, staged, keep_old=bool(properties[UNDOABLE_RUN]))


def restore_previous(table: Table, properties: Mapping[str, str]) -> None:
    """Restore the previous table's data, schema and partitions, and drop the current version."""
    previous = table.companion("previous")
    with _recover_on_exit(table):
        previous.set_properties({**properties, UNDOABLE_RUN: ""})
        _swap_table(table, previous, keep_old=False)


def recover_rebuild(table: Table) -> None:
    """Complete or roll back an interrupted rebuild. This is a no-op if there is none."""
    staged, retired, previous = map(table.companion, ("staged", "retired", "previous"))
    if not table.exists():
        if not retired.exists():
            drop_helper_table(staged)
            drop_helper_table(previous)
            return
        retired.rename_to(table)

    table.entry.reclaim_folder()
    for replacement in (staged, previous):
        if _shares_location(replacement, table):
            table.entry.copy_partitions(replacement.entry)
            replacement.drop()
    drop_helper_table(staged)

    if not retired.exists():
        return
    just_created = retired.entry.location.lower().endswith(f"/{retired.name.lower()}")
    if just_created or _shares_location(retired, table):
        # The swap never happened.
        retired.drop()
        return
    drop_helper_table(previous)
    if table.describe(any_format=True).properties.get(UNDOABLE_RUN):
        retired.rename_to(previous)
    else:
        drop_helper_table(retired)


def drop_helper_table(helper: Table) -> None:
    """Drop a helper table, deleting its files if the table it represents was managed."""
    if helper.exists():
        helper.entry.reclaim_folder()
        helper.drop()


@contextmanager
def _recover_on_exit(table: Table) -> Iterator[None]:
    """Run `recover_rebuild` after the block, whether it succeeds or fails."""
    try:
        yield
    except Exception:
        recover_rebuild(table)
        raise
    recover_rebuild(table)


def _swap_table(table: Table, replacement: Table, keep_old: bool) -> None:
    retired = table.companion("retired")
    if not table.exists():
        replacement.rename_to(table)
    elif table.entry.can_become(replacement.entry):
        retired.create_like(table)
        _remove_new_folder(retired)
        retired.entry.mirror(table.entry)
        if keep_old:
            retired.entry.copy_partitions(table.entry)
        table.entry.become(replacement.entry)
    else:
        table.entry.release_folder()
        table.rename_to(retired)
        replacement.rename_to(table)


def _remove_new_folder(helper: Table) -> str:
    """Remove the empty directory just created for `helper` and return its parent path."""
    location = helper.entry.location
    StoragePath(helper.spark, location).remove(recursive=False)
    return location.rpartition("/")[0]


def _find_available_folder(
    table: Table, info: TableInfo | None, database_path: str
) -> str:
    """Return the table's default path, or a new sibling path if the default is in use."""
    default_path = f"{database_path}/{table.name.lower()}"
    in_use = (
        StoragePath(table.spark, default_path).exists()
        or info
        and info.location == default_path
    )
    return new_alternate_folder(default_path) if in_use else default_path


def _shares_location(helper: Table, table: Table) -> bool:
    return helper.exists() and helper.entry.location == table.entry.location
