"""Load configuration: partition layout, write policy and run identity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from tableferry.errors import LayoutError

# Default maximum number of data files per partition or unpartitioned table.
MAX_FILES = 16


@dataclass(frozen=True)
class KeyBuckets:
    """Hash partitioning on the primary key into `count` buckets."""

    key: tuple[str, ...]
    count: int

    @property
    def column(self) -> str:
        """The added bucket column's name. It includes the count, so a new count is a new layout."""
        return f"key_bucket_{self.count}"


@dataclass(frozen=True)
class Layout:
    """How a target is partitioned: by load date, by source columns, by both or not at all.

    Attributes:
        columns: Source columns to partition by, outermost first.
        date_column: A string column added by the load that holds the run date. It is the top-level
            partition column and replaces any source column of the same name.
        buckets: How to derive the bucket column, which is in `columns` but not in the source.
    """

    columns: tuple[str, ...] = ()
    date_column: str | None = None
    buckets: KeyBuckets | None = None

    @classmethod
    def by(cls, *columns: str) -> Layout:
        """Partition by source columns."""
        return cls(columns)

    @classmethod
    def by_load_date(cls, date_column: str, *columns: str) -> Layout:
        """Partition by load date, then by any given source columns."""
        return cls(columns, date_column)

    @classmethod
    def by_key_bucket(cls, key: Sequence[str], count: int) -> Layout:
        """Partition by a hash of the primary key, so a merge touches only the affected buckets."""
        if count < 1:
            raise ValueError(f"count must be at least 1, not {count}")
        buckets = KeyBuckets(tuple(key), count)
        return cls((buckets.column,), buckets=buckets)

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """All partition columns, outermost first."""
        return (
            self.columns
            if self.date_column is None
            else (self.date_column, *self.columns)
        )

    def check(self, source_columns: Sequence[str]) -> None:
        """Raise `LayoutError` unless this layout is valid for `source_columns`."""
        required = self.buckets.key if self.buckets else self.columns
        missing = [name for name in required if name not in source_columns]
        if missing:
            raise LayoutError(f"the source lacks the partition columns {missing}")
        partition_names = {name.lower() for name in self.partition_columns}
        if len(partition_names) < len(self.partition_columns):
            raise LayoutError(
                f"a partition column is repeated in {list(self.partition_columns)}"
            )
        if partition_names.issuperset(name.lower() for name in source_columns):
            raise LayoutError(
                "at least one column must remain outside the partition columns"
            )


@dataclass(frozen=True)
class Policy:
    """The write policy for a target.

    Attributes:
        max_files: Maximum number of data files per partition per write. This also caps the number
            of tasks writing a partition, so raise it for very large partitions, or pass `None` to
            derive the file count from the data size.
        keep_history: Whether a load overwrites only its own load date instead of the whole table.
        in_place: Whether a full reload truncates the table and then writes to it. By default it
            writes a staging table and swaps it in, so the previous snapshot stays readable during
            the load and survives a failure. That requires storage for both copies.
        keep_previous: Whether to retain the replaced table until the next load, so that the load
            can be rolled back.
    """

    max_files: int | None = MAX_FILES
    keep_history: bool = False
    in_place: bool = False
    keep_previous: bool = False

    def __post_init__(self) -> None:
        if self.max_files is not None and self.max_files < 1:
            raise ValueError(f"max_files must be at least 1, not {self.max_files}")
        if self.keep_previous and not self.switches_tables:
            raise ValueError(
                "keep_previous goes with neither keep_history nor in_place"
            )

    @property
    def switches_tables(self) -> bool:
        """Whether every load writes a complete new table and swaps it with the existing one."""
        return not (self.keep_history or self.in_place)


@dataclass(frozen=True)
class Run:
    """One execution of a load. Passing an equal run again resumes it instead of repeating it.

    Attributes:
        day: The run date, today by default. `None` for runs that are not tied to a date.
        name: Distinguishes runs with the same date. Defaults to a random UUID.
    """

    day: date | None = field(default_factory=date.today)
    name: str = field(default_factory=lambda: uuid4().hex)
