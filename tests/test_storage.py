"""Tests for versioned folders, materialized tables and the shared checkpoint directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from ledgergate.sources.versions import VersionedFolder
from ledgergate.sources.workspace import materialize, shared_folder

DDL = "key string, value int"


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "out"))
    assert folder.current() is None
    with folder.publish(run_id="first") as first_version:
        spark.range(1).write.parquet(first_version.path)
    with pytest.raises(KeyboardInterrupt), folder.publish(
        run_id="second"
    ) as interrupted_version:
        spark.range(2).write.parquet(interrupted_version.path)
        raise KeyboardInterrupt
    assert folder.current() == first_version
    assert folder.finished_by("first") and not folder.finished_by("second")

    with folder.publish(run_id=None) as retry_version:
        spark.range(3).write.parquet(retry_version.path)
    assert spark.read.parquet(folder.current().path).count() == 3
    assert not folder.finished_by(None)
    assert Path(first_version.path).exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
