"""Tests for the operators' Spark session setup and batch slicing."""

from __future__ import annotations

import zipfile
from pathlib import Path

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import SparkFiles

from tableferry.llm.columns import prepare_executors, iter_slices

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_package_is_shipped_once_and_custom_batch_limit_is_preserved(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(MAX_BATCH_BYTES_KEY, "1234")

    for session in (default_session, tuned_session):
        prepare_executors(session)

    assert (
        default_session.conf.get(MAX_BATCH_BYTES_KEY),
        tuned_session.conf.get(MAX_BATCH_BYTES_KEY),
    ) == (str(4 << 20), "1234")
    [package_zip] = Path(SparkFiles.getRootDirectory()).glob("package-*.zip")
    assert zipfile.Path(package_zip, "tableferry/llm/extraction/dom.py").exists()


@given(st.lists(st.none() | st.binary(max_size=30)), st.integers(0, 20))
def test_slices_cover_all_values_and_exceed_limit_by_at_most_one_value(values, limit):
    parts = [values[part] for part in iter_slices(pa.array(values, pa.binary()), limit)]

    assert sum(parts, []) == values
    assert all(sum(len(value or b"") for value in part[1:]) <= limit for part in parts)
