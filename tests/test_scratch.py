"""Tests that scratch data goes to the shared checkpoint directory and cleanup is scoped."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from sensorlake.primitives.scratch import materialize, scratch_folder, scratch_scope


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = Path(scratch_folder(spark).removeprefix("file:"))
    with scratch_scope():
        df = materialize(spark.range(5))
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(unscoped_dir.parent) and df.count() == 5
    assert unscoped_dir.exists() and not file.exists()


def test_scratch_folder_uses_configured_checkpoint_dir():
    cluster_session = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch_folder(cluster_session).startswith("hdfs:///shared/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)
