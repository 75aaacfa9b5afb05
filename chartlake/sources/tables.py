"""Versioned Parquet tables with atomic writes on any file system or object store.

Each write goes to a new version folder and is committed by Spark's success marker. Readers ignore
partial output from failed jobs. Nothing is overwritten or deleted, so a DataFrame keeps reading
the snapshot it was created from. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import StructType

from chartlake.operators.choose import last_per_key
from chartlake.operators.skew import filter_by_keys
from chartlake.session import session_settings
from chartlake.sources.commits import (
    SUCCESS_MARKER,
    VERSION_COLUMN,
    WRITE_COLUMN,
    Commit,
    CommittedAppendsDataSource,
)
from chartlake.sources.paths import matching_paths
from chartlake.workspace import materialize

WRITE_FOLDER_GLOB = f"{VERSION_COLUMN}=*/{WRITE_COLUMN}=*"
WRITES_PER_COMPACTION = 50
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_WRITE_SETTINGS = {
    # A bundle's entry array is read in full, so variant shredding slows both writes and reads.
    "spark.sql.variant.writeShredding.enabled": "false",
    # Keeping one writer open per partition value avoids sorting documents before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Unlike the default type, this one has statistics, enabling data skipping on load time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a versioned table rather than plain Parquet files."""
    return bool(matching_paths(spark, f"{path}/{VERSION_COLUMN}=*"))


def _base_version(commits: Sequence[Commit]) -> int:
    return max(
        (commit.version for commit in commits if commit.mode == "replace"), default=0
    )


class Table:
    """A versioned Parquet table that supports replace and append writes.

    A write's optional ``label`` is an idempotency key: the write is skipped if that label is
    already committed, so job restarts and micro-batch replays are safe. A list of DataFrames is
    written sequentially as a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        if re.search(r"[\\*?\[\]{}]", path):
            raise ValueError(f"a table's path must not be a pattern: {path!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = self._declared_schema = (
            StructType.fromDDL(schema) if schema else None
        )
        self._partition_by = list(partition_by)
        self._commits: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Listing is incremental after the first call."""
        if self._commits:
            self._commits.pop()
        else:
            self._commits = self._finished("*")
        while new_commits := self._finished(
            self._commits[-1].version + 1 if self._commits else 1
        ):
            self._commits += new_commits
        return list(self._commits)

    def superseded(self) -> list[Commit]:
        """Return the commits before the last replace, which only older readers and streams need."""
        commits = self.commits()
        base_version = _base_version(commits)
        return [commit for commit in commits if commit.version < base_version]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self.commits()), default=0)

    def base_version(self) -> int:
        """Return the version of the last replace, or 0 if none. Reads skip earlier versions."""
        return _base_version(self.commits())

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def replace(self, rows: DataFrame | list[DataFrame], label: str = "") -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back."""
        self._write(rows, "replace", label)
        return self.read()

    def append(self, rows: DataFrame | list[DataFrame], label: str = "") -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "append", label)

    def compact(self) -> None:
        """Rewrite the table as a single commit to consolidate small appends."""
        self.replace(self.read())

    def compact_if_fragmented(self) -> None:
        """Compact the table if it has at least ``WRITES_PER_COMPACTION`` live commits."""
        if len(self._live_commits()) >= WRITES_PER_COMPACTION:
            self.compact()

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        return self.read_versioned().drop(VERSION_COLUMN)

    def read_versioned(self) -> DataFrame:
        """Read all rows from the last replace onward, each with its commit version."""
        return self._scan(self._live_commits())

    def stream(self) -> DataFrame:
        """Read committed appends as a stream. Compaction does not re-emit rows."""
        self.spark.dataSource.register(CommittedAppendsDataSource)
        return self.spark.readStream.load(
            self.path, CommittedAppendsDataSource.name(), self.read().schema
        )

    def _finished(self, version: int | str) -> list[Commit]:
        marker_glob = (
            f"{self.path}/{VERSION_COLUMN}={version}/{WRITE_COLUMN}=*/{SUCCESS_MARKER}"
        )
        return sorted(map(Commit.marked_by, matching_paths(self.spark, marker_glob)))

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        base_version = _base_version(commits)
        return [commit for commit in commits if commit.version >= base_version]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            schema = StructType(list(self._schema)).add(VERSION_COLUMN, "integer")
            if not commits:
                return self.spark.createDataFrame([], schema).limit(0)
            reader = reader.schema(schema)
        elif not commits:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return reader.parquet(*(commit.path for commit in commits)).drop(WRITE_COLUMN)

    def _write(self, rows: DataFrame | list[DataFrame], mode: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -: {label!r}"
            )
        if label and self.has(label):
            return
        write_id = f"{mode}-{label}-{uuid.uuid4().hex[:12]}"
        write_path = f"{self.path}/{VERSION_COLUMN}={self.version() + 1}/{WRITE_COLUMN}={write_id}"
        dfs = rows if isinstance(rows, list) else [rows]
        with session_settings(dfs[0].sparkSession, _WRITE_SETTINGS):
            for df in dfs:
                writer = df.write.option(_MARKER_OPTION, df is dfs[-1])
                writer.parquet(
                    write_path, "append", partitionBy=self._partition_by or None
                )
        self._schema = self._declared_schema or dfs[0].schema


class KeyedTable(Table):
    """A merge-on-read table with one current row per key.

    Upserts append only the changed rows, and reads deduplicate to the latest row per key. After
    ``compact``, reads are plain scans again.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        commits = self._live_commits()
        df = self._scan(commits)
        if len(commits) > 1:
            df = last_per_key(df, self.keys, VERSION_COLUMN)
        return df.drop(VERSION_COLUMN)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching ``keys_df``, whose columns are a subset of the keys."""
        df = filter_by_keys(self.read_versioned(), keys_df)
        return last_per_key(df, self.keys, VERSION_COLUMN).drop(VERSION_COLUMN)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or update by key. Keys must be unique within ``rows``."""
        self.append(rows, label)

    def merge_newest(self, updates_df: DataFrame, recency_column: str) -> None:
        """Upsert the latest row per key by ``recency_column``, unless the stored row is as recent."""
        latest_df = last_per_key(updates_df, self.keys, recency_column)
        if self.exists():
            latest_df = materialize(latest_df)
            keys_df = latest_df.select(*self.keys)
            matched_df = self.read_versioned().join(keys_df, self.keys, "left_semi")
            stored_df = matched_df.groupBy(*self.keys).agg(
                max_by(recency_column, VERSION_COLUMN).alias("_stored")
            )
            latest_df = (
                latest_df.join(stored_df, self.keys, "left")
                .where(col("_stored").isNull() | (col(recency_column) > col("_stored")))
                .select(*updates_df.columns)
            )
        self.upsert(latest_df)

    def compared_with(self, version: int) -> DataFrame:
        """Return the current rows with their values as of ``version`` in a ``before`` struct.

        ``before`` is null for keys added later. The table must not have been compacted since
        ``version``.
        """
        if 0 < version < self.base_version():
            raise ValueError(f"version {version} of {self.path} has been compacted")
        df = self.read_versioned()
        values = struct(
            *(name for name in df.columns if name not in (*self.keys, VERSION_COLUMN))
        )
        prior_version = when(col(VERSION_COLUMN) <= version, col(VERSION_COLUMN))
        return (
            df.groupBy(*self.keys)
            .agg(
                max_by(values, VERSION_COLUMN).alias("now"),
                max_by(values, prior_version).alias("before"),
            )
            .select(*self.keys, "now.*", "before")
        )
