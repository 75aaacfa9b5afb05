"""List and read JSON files staged in landing areas.

Files from an uploads table and files from a folder share the same schema: ``upload_id``,
``stage``, ``file_name``, ``modified_at``, ``uploaded_at`` and ``content``.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    md5,
    octet_length,
    struct,
    zeroifnull,
)

from chartlake.operators.sequences import Sequences, row_number
from chartlake.operators.skew import get_shuffle_partitions
from chartlake.sources.paths import resolve_arrow_path
from chartlake.workspace import materialize

JSON_SUFFIXES = (".json", ".json.gz")
FILE_VERSION_COLUMNS = ["file_name", "modified_at", "size_bytes"]

_BYTES_PER_TASK = 32 << 20
_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_file": pa.bool_(),
    }
)


def read_folder(
    spark: SparkSession,
    path: str,
    stage: str = "internal",
    known: DataFrame | None = None,
) -> DataFrame:
    """Read JSON files under a local or object-store path, with ids from ``assign_upload_ids``."""
    return with_content(assign_upload_ids(list_folder(spark, path), known), path, stage)


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List each JSON file's relative name, modification time and size, without opening it.

    Listing is distributed across tasks, one folder level at a time. Spark's built-in listing is
    unsuitable: it skips empty files and names starting with a dot or an underscore, and collects
    all results on the driver.
    """
    file_system, base_path, root_info = _resolve_stage_path(path)

    def to_record_batch(file_infos: list[FileInfo]) -> pa.RecordBatch:
        rows = [
            (info.path[len(base_path) + 1 :], info.mtime, info.size, info.is_file)
            for info in file_infos
            if info.type == FileType.Directory
            or info.is_file
            and info.path.endswith(JSON_SUFFIXES)
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_LISTING_SCHEMA))
        )

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            selector = FileSelector(
                f"{base_path}/{folder}".rstrip("/"), allow_not_found=True
            )
            file_infos = file_system.get_file_info(selector)
            for offset in range(0, len(file_infos), _ENTRIES_PER_BATCH):
                yield to_record_batch(file_infos[offset : offset + _ENTRIES_PER_BATCH])

    level_dfs = [spark.createDataFrame(pa.table(to_record_batch([root_info])))]
    while num_folders := (folders_df := level_dfs[-1].where(~col("is_file"))).count():
        partitioned_df = folders_df.repartition(
            min(num_folders, get_shuffle_partitions(folders_df))
        )
        level_dfs.append(
            materialize(partitioned_df.mapInArrow(list_children, folders_df.schema))
        )
    return (
        reduce(DataFrame.union, level_dfs)
        .where("is_file")
        .select(*FILE_VERSION_COLUMNS)
    )


def assign_upload_ids(
    listing_df: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Add an ``upload_id`` and an ``is_new`` flag to each listed file.

    File versions in ``known`` keep their ids, even if the folder has moved. New versions get ids
    above the known maximum, ordered by modification time and name, so ids increase across loads.
    """
    known_ids_df = listing_df.limit(0).withColumn("upload_id", lit(0).cast("bigint"))
    max_id = 0
    if known is not None:
        known_ids_df = known.groupBy(*FILE_VERSION_COLUMNS).agg(
            F.min("upload_id").alias("upload_id")
        )
        (max_id,) = known.agg(zeroifnull(F.max("upload_id"))).first()
    joined_df = listing_df.join(known_ids_df, FILE_VERSION_COLUMNS, "left").withColumn(
        "is_new", isnull("upload_id")
    )
    sequences = Sequences.of(joined_df, ["is_new"], ["modified_at", "file_name"])
    numbered_df = sequences.scan(place=row_number()).rows
    upload_id = coalesce("upload_id", max_id + col("place")).alias("upload_id")
    return materialize(numbered_df.select(upload_id, *FILE_VERSION_COLUMNS, "is_new"))


def with_content(
    uploads_df: DataFrame, path: str, stage: str = "internal"
) -> DataFrame:
    """Convert a folder listing with upload ids to upload rows, reading ``content`` lazily.

    Only files whose content is used are opened. Files deleted since the listing have null content.
    """
    file_system, base_path, _ = _resolve_stage_path(path)

    def read_file(file_name: str) -> bytes | None:
        try:
            with file_system.open_input_file(f"{base_path}/{file_name}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    @arrow_udf("binary")
    def file_content(file_names: pa.Array) -> pa.Array:
        return pa.array(map(read_file, file_names.to_pylist()), pa.binary())

    (total_bytes,) = uploads_df.agg(zeroifnull(F.sum("size_bytes"))).first()
    num_partitions = (
        uploads_df.sparkSession.sparkContext.defaultParallelism
        + total_bytes // _BYTES_PER_TASK
    )
    return uploads_df.repartition(num_partitions, "upload_id").select(
        "upload_id",
        lit(stage).alias("stage"),
        "file_name",
        "modified_at",
        col("modified_at").alias("uploaded_at"),
        file_content("file_name").alias("content"),
    )


def _resolve_stage_path(path: str) -> tuple[FileSystem, str, FileInfo]:
    """Return a path's file system, the base path for relative file names, and its ``FileInfo``."""
    file_system, root_path = resolve_arrow_path(path.rstrip("/"))
    root_info = file_system.get_file_info(root_path)
    if root_info.type == FileType.NotFound:
        raise FileNotFoundError(f"there is no landing area at {path}")
    return (
        file_system,
        root_path.rpartition("/")[0] if root_info.is_file else root_path,
        root_info,
    )


def directory_listing(files: DataFrame) -> DataFrame:
    """Return the latest upload's metadata and the upload count per stage and JSON file name."""
    is_json = array_contains(
        array(*(col("file_name").endswith(suffix) for suffix in JSON_SUFFIXES)), True
    )
    metadata_df = files.where(is_json & col("content").isNotNull()).select(
        "stage",
        "file_name",
        struct("uploaded_at", "upload_id").alias("arrival"),
        struct(
            "upload_id",
            "modified_at",
            octet_length("content").cast("bigint").alias("size_bytes"),
            md5("content").alias("md5"),
        ).alias("upload"),
    )
    return (
        metadata_df.groupBy("stage", "file_name")
        .agg(max_by("upload", "arrival").alias("latest"), count("*").alias("uploads"))
        .select("stage", "file_name", "latest.*", "uploads")
    )
