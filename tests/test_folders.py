"""Tests for scratch directories and snapshot publishing."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.failures import StagedFailure
from tillroll.errors import ConfigurationError
from tillroll.sources.scratch import get_shared_folder
from tillroll.sources.shelf import SnapshotStore


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    assert (
        get_shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:/work"}))
        == "hdfs:/work"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_publish_is_atomic_across_datasets(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    with store.publish() as snapshot:
        snapshot.write("a", spark.range(1))
        snapshot.write("b", spark.range(2))
    with pytest.raises(StagedFailure), store.publish() as snapshot:
        snapshot.write("a", spark.range(10))
        snapshot.extend("b", spark.range(10))
        raise StagedFailure
    for reader in (store, SnapshotStore(spark, tmp_path)):
        assert [reader.current().read(name).count() for name in "ab"] == [1, 2]


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), SnapshotStore(spark, tmp_path).publish():
        with SnapshotStore(spark, tmp_path).publish() as concurrent_snapshot:
            concurrent_snapshot.write("a", spark.range(1))
    assert "a" in SnapshotStore(spark, tmp_path).current()


def test_writer_cleans_up_only_its_own_expired_snapshots(spark, tmp_path):
    previous_store, current_store, folders = (
        SnapshotStore(spark, tmp_path),
        SnapshotStore(spark, tmp_path, keep=2),
        [],
    )
    for store in (previous_store, current_store, current_store, current_store):
        with store.publish() as snapshot:
            snapshot.write("a", spark.range(1))
        folders += snapshot.folders("a")
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]
