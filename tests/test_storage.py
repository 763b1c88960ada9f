from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from seriesloom.sources.folders import new_workspace_path, store, write_once


def test_store_rejects_committed_output_with_different_origin(spark, tmp_path):
    output_path = str(tmp_path / "result")
    assert store(spark.range(3), output_path, origin="three").count() == 3
    assert store(spark.range(3), output_path, origin="three").count() == 3
    with pytest.raises(FileExistsError, match="made from 'three'"):
        store(spark.range(5), output_path, origin="five")


def test_write_once_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_once(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_workspace_path(spark, "job")
    second_path = new_workspace_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace_path(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_local_session_without_checkpoint_dir_falls_back_to_spark_temp_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert SparkFiles.getRootDirectory() in new_workspace_path(
        SimpleNamespace(conf={}, sparkContext=context), "job"
    )


def read_raw_values(spark, table):
    """Read the table's values directly from Parquet, as an external reader without this library would."""
    return sorted(
        (str(row.on), row.v) for row in spark.read.parquet(table.folder).collect()
    )
