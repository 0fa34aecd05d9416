"""Tests for snapshot storage, snapshot cleanup and concurrent Spark actions."""

import threading
from types import SimpleNamespace

import pytest

from journeykit.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    run_with_snapshot_cleanup,
    release_snapshots,
    releasing_snapshots,
    get_shared_folder,
    snapshot,
)
from journeykit.sources.files import exists


def stub_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_snapshots_are_written_to_shared_folder(spark):
    (file,) = snapshot(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


def test_cleanup_removes_only_owned_snapshots(spark):
    outer_df = snapshot(spark.range(3))
    with releasing_snapshots():
        (inner_df,) = run_concurrently(spark, lambda: snapshot(outer_df))
        release_snapshots(spark.read.parquet(*outer_df.inputFiles()))
    assert not any(exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_cleanup_removes_intermediate_snapshots_and_keeps_result(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(snapshot(spark.range(3)))
        return snapshot(intermediate_dfs[0])

    with releasing_snapshots():
        result_df = run_with_snapshot_cleanup(build)
        assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())
        assert result_df.count() == 3
    assert not any(exists(spark, file) for file in result_df.inputFiles())


def test_shared_folder_setting_is_optional_only_in_local_mode():
    assert get_shared_folder(stub_session_without_checkpoint_dir("local[2]"))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(stub_session_without_checkpoint_dir("yarn"))


def test_actions_run_concurrently_and_preserve_result_order(spark):
    start_barrier = threading.Barrier(2, timeout=60)

    def action(result: str) -> str:
        start_barrier.wait()
        return result

    assert run_concurrently(spark, lambda: action("a"), lambda: action("b")) == [
        "a",
        "b",
    ]


def test_exception_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
