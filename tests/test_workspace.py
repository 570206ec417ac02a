"""Test the location and cleanup of checkpoint and scratch files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from stayledger import workspace
from stayledger.concurrency import run_concurrently
from stayledger.sources.storage import Location


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in path for path in df.inputFiles()
    )


def test_cluster_never_falls_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_folder(cluster_session)


def test_scratch_dir_is_removed_after_failure(spark):
    with pytest.raises(OSError), workspace.scratch_folder(spark) as scratch_dir:
        workspace.materialize(spark.range(3), scratch_dir)
        raise OSError
    assert not Path(scratch_dir).exists()


def test_cleanup_removes_only_current_run_files(spark, monkeypatch):
    other_run_df = workspace.materialize(spark.range(3))
    monkeypatch.setattr(workspace, "_RUN_FOLDER", "this-run")
    workspace.materialize(spark.range(3))
    workspace.cleanup_working_files(spark)
    assert not Path(workspace.get_shared_folder(spark), "this-run").exists()
    assert other_run_df.count() == 3


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    names = ["_sul", "a b", "a%20b", "a,b", "line\nbreak", "são paulo"]
    assert folder.names() == (folder / "absent").names() == []
    for name in names:
        (folder / name).make_folder()
    assert folder.names() == names
