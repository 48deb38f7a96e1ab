"""Utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

# Directories registered by this run. Only these are eligible for cleanup.
_owned_dirs: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute, with its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """Return a value from the session's Hadoop configuration."""
    return spark._jsc.hadoopConfiguration().get(key)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of all files at or under the given paths."""
    resolved_paths = (_resolve_hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def new_dir_path(parent: str, prefix: str) -> str:
    """Generate a unique directory path and register it as owned by this run, without creating it."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_dirs.add(path)
    return path


def remove_owned_dirs(
    spark: SparkSession, should_remove: Callable[[str], bool]
) -> None:
    """Delete the directories that this run registered with ``new_dir_path`` and that match ``should_remove``."""
    for path in sorted(filter(should_remove, _owned_dirs)):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _owned_dirs.remove(path)


def make_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    make_dir(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones that Spark ignores; empty if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a catalog."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. Fails if the path already exists."""
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    fs, source = _resolve_hadoop_path(spark, temp_path)
    _, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)
