"""Fixtures for the sample corpus."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_column(corpus_dir: str) -> Callable[[str, str], dict]:
    """Return a reader that loads a corpus column as a dict keyed by the table's first column."""

    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
        return dict(
            zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True)
        )

    return read_column
