"""Write-once Parquet directories on any Hadoop file system.

Output is written to a hidden staging path and renamed on success, so a visible directory is always
complete, and a job that finds it can skip that step. Nothing is ever overwritten or deleted. Like
Spark's streaming checkpoints, this requires atomic renames and a single writer per target.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_FINGERPRINT_FILE = "_origin"

_log = logging.getLogger(__name__)


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return is_file(spark, join_path(folder, _SUCCESS_MARKER))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make {folder}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, target = _get_fs_and_path(spark, new_path)
    fs.mkdirs(fs.makeQualified(target).getParent())
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, path)[1], target):
        raise OSError(
            f"could not move {path} to {new_path}; is another run writing there?"
        )


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    staging_path = _new_staging_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def is_complete_with_fingerprint(spark: SparkSession, folder: str, origin: str) -> bool:
    """Return whether a previous run completed the directory with the same fingerprint.

    ``origin`` is a fingerprint of the input and settings. A complete directory with a different fingerprint
    raises ``FileExistsError``, since reusing it would silently return stale results.
    """
    if not is_complete(spark, folder):
        return False
    fingerprint_path = join_path(folder, _FINGERPRINT_FILE)
    stored_origin = (
        read_text(spark, fingerprint_path) if is_file(spark, fingerprint_path) else ""
    )
    if stored_origin != origin:
        raise FileExistsError(
            f"{folder} was made from {stored_origin!r}, not from {origin!r}; choose a new folder"
        )
    _log.info("keeping %s, which an earlier run completed", folder)
    return True


def create_once(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], None],
    *,
    origin: str = "",
) -> None:
    """Run ``write_fn`` on a staging path and rename it to ``folder``; no-op if :func:`is_complete_with_fingerprint`."""
    if is_complete_with_fingerprint(spark, folder, origin):
        return
    if exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists but is not a complete result; move it away first"
        )
    staging_path = _new_staging_path(spark, folder)
    write_fn(staging_path)
    if not is_complete(spark, staging_path):
        write_text_atomic(spark, join_path(staging_path, _SUCCESS_MARKER), "")
    if origin:
        write_text_atomic(spark, join_path(staging_path, _FINGERPRINT_FILE), origin)
    rename(spark, staging_path, folder)
    _log.info("wrote %s", folder)


def write_once(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), *, origin: str = ""
) -> None:
    """Write a DataFrame as Parquet with the write-once semantics of :func:`create_once`."""
    write_fn = partial(df.write.parquet, partitionBy=list(partition_by) or None)
    create_once(df.sparkSession, folder, write_fn, origin=origin)


def store(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), *, origin: str = ""
) -> DataFrame:
    """Write a DataFrame with :func:`write_once` and read it back from storage."""
    write_once(df, folder, partition_by, origin=origin)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may lack that setting. It then uses the application's own scratch folder, which
    Spark clears when it ends; on a cluster, executors could not see that.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file:{SparkFiles.getRootDirectory()}"
    return join_path(base_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory so multiple actions can reuse it without recomputation."""
    return store(df, new_workspace_path(df.sparkSession, prefix))


def _new_staging_path(spark: SparkSession, path: str) -> str:
    return join_path(
        _get_fs_and_path(spark, path)[1].getParent().toString() or ".",
        f".unfinished-{uuid.uuid4().hex}",
    )
