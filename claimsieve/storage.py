"""Shared storage for scratch tables that survive executor loss, and for small control files.

All paths use the Hadoop FileSystem API, so HDFS and object stores work like local directories.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when Spark exits."""
    run_dir = f"{shared_folder(spark)}/claimsieve-{_RUN_ID}"
    fs, path = _get_fs_and_path(spark, run_dir)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return f"{_SCRATCH_SCOPE.get() or run_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created in this context on exit. Intended for long-running jobs."""
    scope_dir = scratch_path(spark, "scope")
    token = _SCRATCH_SCOPE.set(scope_dir)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        delete_owned_path(spark, scope_dir)


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing table, and read it back."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This enables column pruning downstream and gives Spark accurate size statistics when it
    decides whether to broadcast the table.
    """
    return write_table(df, scratch_path(df.sparkSession, "table"), compression)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def delete_owned_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a path. The caller must have created it during this run."""
    fs, path = _get_fs_and_path(spark, location)
    fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, as Spark would resolve it."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or `[]` if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_json_atomically(spark: SparkSession, location: str, content: Any) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} has already been published")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON control file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
