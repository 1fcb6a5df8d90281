"""Tests for the location and cleanup of scratch directories for intermediate results."""

from __future__ import annotations

from unittest import mock

import pytest

from tableferry.scratch import ScratchDir, materialize, get_scratch_root
from tests.support import collect_row_counts, settings


@pytest.fixture
def shared(spark, tmp_path):
    """A shared checkpoint directory that already contains an unrelated file."""
    (tmp_path / "other").touch()
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/"}),
    ):
        yield tmp_path


def test_scratch_dir_removes_only_its_own_files_on_failure(spark, shared):
    materialized_df = materialize(spark.range(3))
    paths_before = set(shared.iterdir())

    with pytest.raises(OSError), ScratchDir(spark) as scratch:
        assert collect_row_counts(scratch.store(spark.range(3))) == collect_row_counts(
            materialized_df
        )
        assert paths_before < set(shared.iterdir())
        raise OSError

    assert set(shared.iterdir()) == paths_before
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_falls_back_to_warehouse_dir(master):
    mock_spark = mock.Mock(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"})
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None

    assert get_scratch_root(mock_spark) == "hdfs:///warehouse/tableferry_scratch"
