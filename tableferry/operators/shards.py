"""Load a table that is sharded across several databases into a single target."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tableferry.catalog.warehouse import Target
from tableferry.errors import SchemaError
from tableferry.functions.text import qualified_table_name
from tableferry.operators.arrange import conform_to_schema
from tableferry.operators.load import write_snapshot_once, read_stored_rows
from tableferry.operators.manifest import build_manifest
from tableferry.plans.schema import Action, merge_schemas
from tableferry.plans.spec import Run

# Target column that identifies each row's source database.
SHARD = "msl_dbase"


def load_shards(target: Target, shards: Mapping[str, DataFrame], run: Run) -> Action:
    """Union and load all shard snapshots, so that no shard overwrites another.

    The target schema is `SHARD` plus every column from any shard, with types widened as needed.
    All shards are loaded in one write: if one database cannot be read, the target is unchanged.
    The ledger gets one row per database and partition in which that database has rows.

    Args:
        shards: Snapshots keyed by database name. Order does not matter.

    Raises:
        SchemaError: A column has incompatible types, or a snapshot already has a `SHARD` column.
    """
    shard_names = sorted(shards)
    schema = reduce(merge_schemas, (shards[name].schema for name in shard_names))
    if SHARD in map(str.lower, schema.names):
        raise SchemaError(f"the source has a column {SHARD} of its own")
    shard_dfs = (
        conform_to_schema(shards[name], schema).select(lit(name).alias(SHARD), "*")
        for name in shard_names
    )

    action = write_snapshot_once(target, reduce(DataFrame.union, shard_dfs), run)
    if action is not Action.ALREADY_DONE:
        manifest_columns = list(
            dict.fromkeys([*target.layout.partition_columns, SHARD])
        )
        source = qualified_table_name(SHARD, lit(target.source.rpartition(".")[2]))
        target.record(
            build_manifest(read_stored_rows(target, [run.day]), manifest_columns),
            run,
            source,
        )
    return action
