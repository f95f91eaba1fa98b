"""Tests for checkpoint and staging directories on shared storage."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from lakeward import LakewardError, storage


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///scratch")
    assert storage.shared_scratch_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(LakewardError, match=storage.CHECKPOINT_SETTING):
        storage.shared_scratch_folder(make_mock_session("yarn", None))


def test_staged_files_are_deleted_on_success_and_retained_on_error(spark):
    with storage.staged(spark.range(3).coalesce(1)) as staged_df:
        (successful_run_file,) = staged_df.inputFiles()
    with pytest.raises(InterruptedError, match="is kept in"):
        with storage.staged(spark.range(3).coalesce(1)) as staged_df:
            (failed_run_file,) = staged_df.inputFiles()
            raise InterruptedError
    assert not storage.exists(spark, successful_run_file)
    assert storage.exists(spark, failed_run_file)
