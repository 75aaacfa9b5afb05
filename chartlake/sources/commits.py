"""Path conventions for table commits, and a streaming source that reads only committed appends."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSelector
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.sources.paths import resolve_arrow_path

VERSION_COLUMN = "table_version"
WRITE_COLUMN = "table_write"
SUCCESS_MARKER = "_SUCCESS"

_COMMIT_FOLDER_PATTERN = re.compile(
    rf"/{VERSION_COLUMN}=(\d+)/{WRITE_COLUMN}=(replace|append)-([\w-]*)-\w+$"
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True, order=True)
class Commit:
    """Metadata for a committed table write."""

    version: int
    mode: str
    label: str
    path: str

    @classmethod
    def marked_by(cls, marker_path: str) -> Commit:
        """Parse a commit from the path of its success marker."""
        folder = marker_path.removesuffix(f"/{SUCCESS_MARKER}")
        version, mode, label = _COMMIT_FOLDER_PATTERN.search(folder).groups()
        return cls(int(version), mode, label, folder)


class CommittedAppendsDataSource(DataSource):
    """Streams a table's committed appends, using the table version as the offset.

    Spark's built-in file source would also read files from writes that failed before creating a
    success marker, and would list all previous writes on every micro-batch.
    """

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _AppendsStreamReader(self.options["path"], to_arrow_schema(schema))


class _AppendsStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, schema: pa.Schema):
        self._system, self._root = resolve_arrow_path(path)
        self._schema = schema
        self._latest = 0

    def initialOffset(self) -> dict:
        return {VERSION_COLUMN: 0}

    def latestOffset(self) -> dict:
        while self._appended_files(self._latest + 1) is not None:
            self._latest += 1
        return {VERSION_COLUMN: self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        versions = range(start[VERSION_COLUMN] + 1, end[VERSION_COLUMN] + 1)
        files = [
            [file] for version in versions for file in self._appended_files(version)
        ]
        return list(map(InputPartition, files or [[]]))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        dataset = ds.dataset(
            partition.value,
            self._schema,
            filesystem=self._system,
            partitioning="hive",
            partition_base_dir=self._root,
        )
        yield from dataset.to_batches(batch_size=_ROWS_PER_BATCH, use_threads=False)

    def _appended_files(self, version: int) -> list[str] | None:
        """Return the files appended by a version: empty for a replace, or None if uncommitted."""
        folder = f"{self._root}/{VERSION_COLUMN}={version}"
        file_infos = self._system.get_file_info(
            FileSelector(folder, True, recursive=True)
        )
        marker_paths = [
            file.path for file in file_infos if file.base_name == SUCCESS_MARKER
        ]
        if not marker_paths:
            return None
        commit = Commit.marked_by(marker_paths[0])
        committed_paths = (
            file.path for file in file_infos if file.path.startswith(f"{commit.path}/")
        )
        return [
            path
            for path in committed_paths
            if path.endswith(".parquet") and commit.mode == "append"
        ]
