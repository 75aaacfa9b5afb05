"""Upload files to a landing area and sync them to bronze, detecting changes by content.

A landing area has one folder per stage. Bronze identifies files by relative path, so the area can
be moved or copied. The bronze table also serves as the load history, so each run is atomic.
"""

import uuid
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    struct,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from chartlake.operators.choose import last_per_key
from chartlake.operators.selection import filter_by_id_chunks
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.json_format import STRICT, JsonFormat
from chartlake.sources.paths import resolve_arrow_path
from chartlake.sources.stages import (
    directory_listing,
    list_folder,
    assign_upload_ids,
    with_content,
)
from chartlake.sources.tables import VERSION_COLUMN
from chartlake.workspace import materialize

# Percent-encodings for characters that allow path traversal or are invalid in file names.
_ESCAPES = {"/": "%2F", "\0": "%00", ".": "%2E"}
_AMBIGUOUS_PERCENT_PATTERN = "%(?=25|2F|00|2E)"


def upload_files(files_df: DataFrame, landing_path: str) -> None:
    """Write the latest JSON upload per stage and name to ``landing_path/stage``, byte for byte.

    Names are hashed into 256 bucket subfolders so that a stage can be listed in parallel. A file
    that already exists directly under its stage folder is overwritten in place.

    Uploads are filtered by id to avoid shuffling content. Each file is written to a temporary path
    and renamed once complete. Names are escaped to prevent path traversal; a name that is too long
    for the file system fails the job.
    """
    file_system, root_path = resolve_arrow_path(landing_path)
    file_system.create_dir(root_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ensure_dir = cache(file_system.create_dir)
        for batch in batches:
            for stage, bucket, name, content in zip(*batch.columns):
                folder = f"{root_path}/{stage}".rstrip("/")
                if not file_system.get_file_info(f"{folder}/{name}").is_file:
                    folder = f"{folder}/{bucket}"
                    ensure_dir(folder)
                temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{folder}/{name}")
            yield batch.select(["stage"])

    stage = _escape_name("stage", "/\0.")
    name = _escape_name("file_name", "/\0")
    for chunk_df in filter_by_id_chunks(
        files_df, materialize(directory_listing(files_df).select("upload_id"))
    ):
        bucketed_df = chunk_df.select(
            stage, _bucket(name).alias("bucket"), name, "content"
        )
        written_df = bucketed_df.mapInArrow(write_files, "stage string")
        written_df.write.save(format="noop", mode="append")


def sync_folder(
    bronze: BronzeTable, landing_path: str, file_format: JsonFormat = STRICT
) -> int:
    """Load or quarantine each new or changed file, and return the run number.

    Modification times are not trusted, so files with a known name and size are read to compare
    checksums. Bronze retains earlier versions and files that were removed from the folder.
    """
    history_df = bronze.table.read().select(
        col("source_file").alias("file_name"),
        coalesce("upload_id", "bundle_id").alias("upload_id"),
        "size_bytes",
        "content_md5",
    )
    pending_df = list_folder(bronze.table.spark, landing_path)
    max_id = 0
    if bronze.table.exists():
        known_df = materialize(last_per_key(history_df, ["file_name"], "upload_id"))
        pending_df = pending_df.join(
            _find_unchanged_files(pending_df, known_df, landing_path),
            "file_name",
            "left_anti",
        )
        (max_id,) = known_df.agg(zeroifnull(F.max("upload_id"))).first()
    uploads_df = assign_upload_ids(pending_df).withColumn(
        "upload_id", col("upload_id") + max_id
    )
    bronze.load(with_content(uploads_df, landing_path), file_format)
    return bronze.table.version()


def sync_history(bronze: BronzeTable, *extra_columns: Column) -> DataFrame:
    """Return one row per run and processed file, marked NEW or REPLACED and LOADED or SKIPPED.

    ``extra_columns`` are computed from the file's first bronze row. The run number is the table
    version that the run wrote, so compacting the table merges all earlier runs.
    """
    path = _strip_bucket(col("source_file"))
    stage, name = (
        regexp_extract(path, "(?s)(?:([^/]*)/)?(.*)", group) for group in (1, 2)
    )
    files_df = bronze.table.read_versioned().where(zeroifnull("position") == 0)
    history_df = files_df.select(
        col(VERSION_COLUMN).alias("run_no"),
        _unescape_name(stage).alias("stage"),
        _unescape_name(name).alias("file_name"),
        "upload_id",
        struct("status", "content_md5", *extra_columns).alias("outcome"),
    )
    # A run processes each name at most once, so window partition size is bounded by the run count.
    row_num = row_number().over(
        Window.partitionBy("stage", "file_name").orderBy("upload_id")
    )
    arrival = when(row_num == 1, "NEW").otherwise("REPLACED").alias("arrival")
    return history_df.select("run_no", "stage", "file_name", arrival, "outcome.*")


def _find_unchanged_files(
    listing_df: DataFrame, known_df: DataFrame, landing_path: str
) -> DataFrame:
    """Return the listed files whose size and checksum match their latest version in bronze."""
    same_size_df = materialize(listing_df.join(known_df, ["file_name", "size_bytes"]))
    checksum = md5("content").alias("content_md5")
    checksums_df = materialize(
        with_content(same_size_df, landing_path).select("file_name", checksum)
    )
    return checksums_df.join(known_df, checksums_df.columns, "left_semi")


def _bucket(escaped_name: Column) -> Column:
    """Return the hash bucket subfolder for an escaped file name."""
    return concat(lit("bucket-"), substring(md5(escaped_name), 1, 2))


def _strip_bucket(path: Column) -> Column:
    """Remove the parent folder from a path only if it is the file's hash bucket."""
    name = substring_index(path, "/", -1)
    suffix = concat_ws("/", _bucket(name), name)
    stripped_path = concat(left(path, length(path) - length(suffix)), name)
    return when(substring_index(path, "/", -2) == suffix, stripped_path).otherwise(path)


def _escape_name(column_name: str, characters: str) -> Column:
    text = regexp_replace(column_name, _AMBIGUOUS_PERCENT_PATTERN, "%25")
    for character in characters:
        text = replace(text, lit(character), lit(_ESCAPES[character]))
    return text.alias(column_name)


def _unescape_name(text: Column) -> Column:
    for character, escape in (*_ESCAPES.items(), ("%", "%25")):
        text = replace(text, lit(escape), lit(character))
    return text
