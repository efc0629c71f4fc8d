"""Tests for the shared checkpoint directory and other Spark session helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from pagemill import runtime
from pagemill.errors import SetupError


def make_session_without_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_work_folders_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    first, second = (Path(runtime.work_folder(spark, "job")) for _ in range(2))
    assert first != second and first.parent == second.parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert runtime.checkpoint(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        runtime.ensure_checkpoint_dir(make_session_without_dir("yarn"))


def test_local_session_creates_checkpoint_dir():
    session = make_session_without_dir("local[2]")
    checkpoint_dir = runtime.ensure_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_session_settings_are_restored_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.made.up": "1"}
    with runtime.session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.made.up", None) is None
