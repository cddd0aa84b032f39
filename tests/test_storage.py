from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from nodelens.storage import CHECKPOINT_SETTING, new_work_folder


def make_mock_session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_work_folders_are_unique_and_under_checkpoint_directory():
    spark = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path, second_path = (new_work_folder(spark, "tables") for _ in range(2))
    assert first_path != second_path and first_path.startswith("hdfs:///shared/tables-")


def test_path_without_scheme_uses_default_filesystem(spark):
    assert new_work_folder(spark, "tables").startswith("file:/")


def test_cluster_requires_configured_checkpoint_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_work_folder(make_mock_session("yarn", {}), "tables")


def test_local_mode_falls_back_to_temp_directory(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_mock_session("local[2]", {})
    assert new_work_folder(spark, "tables").startswith(f"file:{tmp_path}")
    spark.sparkContext.setCheckpointDir.assert_called_once()
