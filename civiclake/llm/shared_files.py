"""Helpers for tasks that read and write custom-format files on shared storage.

Each task attempt writes to a unique filename and reports it in its output rows. Spark keeps the
output of only one attempt, so a partially written file from a lost executor is never read.
"""

import uuid
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from civiclake.sources import filesystem


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must be new or empty, and return its fully qualified URI."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_dir(spark, folder)
    return filesystem.qualify_path(spark, folder)


def make_unique_filename(stem: str, suffix: str) -> str:
    """Return a filename that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def mounted_path(uri: str) -> str | None:
    """Return the local filesystem path for ``uri``, or ``None`` if it points to remote storage."""
    return uri.removeprefix("file:") if urlparse(uri).scheme in ("", "file") else None


def create(uri: str) -> pa.NativeFile:
    """Create a file and open it for writing."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_output_stream(path, compression=None)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    path = mounted_path(uri)
    return (
        (fs.LocalFileSystem(), path)
        if path
        else fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    )
