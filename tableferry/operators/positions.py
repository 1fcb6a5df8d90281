"""Tracking the last change log position applied to each key of a target, including deleted keys.

Positions distinguish new changes from late or duplicate ones. They are stored in a companion table
that uses the target's key buckets, if any. Each merge appends the positions of its keys, and
periodic compaction removes superseded entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tableferry.catalog.properties import N_APPENDS
from tableferry.catalog.warehouse import Target
from tableferry.functions.sql import column
from tableferry.operators.arrange import repartition_for_write
from tableferry.operators.compaction import compact
from tableferry.operators.rebuild import recover_rebuild
from tableferry.operators.selection import PartitionGroup

# Column holding a change's log position, in both change batches and the positions table.
POSITION = "_position"

APPENDS_PER_COMPACTION = 16


class AppliedPositions:
    """Tracks a target's applied positions. Changes must have the key, `POSITION` and any bucket."""

    def __init__(self, target: Target, key: Sequence[str] = ()):
        self._table = target.table.companion("positions")
        self._key = list(key)
        self._bucket = [target.layout.buckets.column] if target.layout.buckets else []

    def newer(self, changes: DataFrame, buckets: PartitionGroup) -> DataFrame:
        """Return the `changes` newer than their key's applied position. All must be in `buckets`."""
        recover_rebuild(self._table)
        if not self._table.exists():
            return changes
        applied_positions = buckets.select(self._table.read_for_rewrite()).select(
            struct(*map(column, self._key)).alias("_key"), col(POSITION).alias("_known")
        )
        key_conditions = [column(name) == col("_key")[name] for name in self._key]
        return changes.join(
            applied_positions,
            [*key_conditions, col("_known") >= col(POSITION)],
            "left_anti",
        )

    def remember(self, changes: DataFrame) -> None:
        """Save the positions of the applied `changes`, compacting the table periodically."""
        positions = changes.select(*map(column, [*self._key, POSITION, *self._bucket]))
        if not self._table.exists():
            # Store integer keys and positions as longs in case the source widens them later.
            integer_columns = (
                name for name, dtype in positions.dtypes if dtype.endswith("int")
            )
            widened = positions.withColumns(
                {name: column(name).cast("long") for name in integer_columns}
            )
            self._table.create(widened.schema, self._bucket)
        self._table.append(
            repartition_for_write(positions, self._bucket, max_files=None)
        )

        n_appends = int(self._table.describe().properties.get(N_APPENDS, 0)) + 1
        if n_appends >= APPENDS_PER_COMPACTION:
            compact(self._table, APPENDS_PER_COMPACTION - 1, condense=self._latest)
        self._table.set_properties({N_APPENDS: str(n_appends % APPENDS_PER_COMPACTION)})

    def forget(self) -> None:
        """Drop the positions table, which is stale once a snapshot replaces the target's rows."""
        self._table.drop()

    def _latest(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy(*map(column, self._key + self._bucket))
        return grouped.agg(F.max(POSITION).alias(POSITION))
