"""Path utilities for any file system or object store the session is configured for."""

import os
import re

from pyarrow import fs
from pyspark.sql import SparkSession

FILE_STREAM_OPTIONS = {
    # Process a backlog in bounded micro-batches to limit the work lost on restart.
    "maxBytesPerTrigger": str(256 << 30),
    # By default a stream ignores files written over a week before the newest one it has seen.
    "maxFileAge": "36500d",
}


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it, for use in Python tasks."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            re.sub("^file:(//)?", "", path)
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including hidden ones that Spark readers skip."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder. The destination must not already exist."""
    (file_system, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {destination}")


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller named and created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
