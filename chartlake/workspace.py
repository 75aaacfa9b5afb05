"""Shared workspace for intermediate results and for output with no explicit path."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chartlake.session import is_local
from chartlake.sources.paths import remove_owned_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_EXPIRING_PATHS: ContextVar[list[str]] = ContextVar("expiring_steps")


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="chartlake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir().name


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_step_path(spark: SparkSession) -> str:
    """Return a unique workspace path, deleted when the current ``expiring_steps`` block exits."""
    path = new_workspace_path(spark, "step")
    _EXPIRING_PATHS.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage, so downstream consumers do not each reparse the documents and
    executor loss causes no recomputation. Later joins also get accurate size statistics.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(materialize_to_path(rows))


def materialize_to_path(rows: DataFrame) -> str:
    """Write ``rows`` as Parquet to a new path in the shared folder, and return that path."""
    path = new_step_path(rows.sparkSession)
    rows.write.parquet(path)
    return path


@contextmanager
def expiring_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data materialized within the block, including any unmasked identifiers.

    DataFrames that depend on that data cannot be used afterwards.
    """
    step_paths: list[str] = []
    token = _EXPIRING_PATHS.set(step_paths)
    try:
        yield
    finally:
        _EXPIRING_PATHS.reset(token)
        for path in step_paths:
            remove_owned_folder(spark, path)
