"""The bronze layer: one semi-structured document per row, with source file metadata."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType, VariantType

from chartlake.functions.json_text import parse_strict
from chartlake.operators.flatten import explode_array, with_parsed_json
from chartlake.operators.selection import filter_by_id_chunks
from chartlake.operators.skew import salted_join
from chartlake.sources.json_format import STRICT, JsonFormat, parse_files
from chartlake.sources.paths import matching_paths
from chartlake.sources.stages import read_folder
from chartlake.sources.tables import VERSION_COLUMN, WRITE_FOLDER_GLOB, Table
from chartlake.workspace import materialize

DOCUMENT_COLUMN = "json_string"
ERROR_MODES = ("skip_file", "abort")

# Deduplication keys for staged files.
FILE_VERSION_KEYS = ("file_name", "modified_at")
UPLOAD_KEYS = ("upload_id",)

_SCHEMA = f"""
    bundle_id bigint, source_file string, modified_at timestamp, loaded_at timestamp,
    {DOCUMENT_COLUMN} variant, upload_id bigint, position int, file_documents int, content_md5 string,
    had_bad_utf8 boolean, had_duplicate_key boolean, fields_removed int, size_bytes bigint,
    reason string, content binary, status string
"""
_QUARANTINE_COLUMNS = (
    "upload_id",
    "file_name",
    "modified_at",
    "reason",
    "size_bytes",
    "content",
)


class LoadAborted(Exception):
    """Raised when a file fails format validation during a load in abort mode."""


def is_bronze_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains data written by a ``BronzeTable``."""
    return bool(matching_paths(spark, f"{path}/{WRITE_FOLDER_GLOB}/status=*"))


def has_variant_documents(bronze: DataFrame) -> bool:
    """Return whether documents are stored as variants rather than JSON text."""
    return isinstance(bronze.schema[DOCUMENT_COLUMN].dataType, VariantType)


def get_document_value(
    bronze: DataFrame, path: str = "$", data_type: str = "variant"
) -> Column:
    """Extract the value at ``path`` from each variant or text document; null if unparsable.

    Text that exceeds the parser's limits fails the job, because it may be a valid bundle.
    """
    if has_variant_documents(bronze):
        return try_variant_get(DOCUMENT_COLUMN, path, data_type)
    return parse_strict(col(DOCUMENT_COLUMN), path, data_type, stop_if_too_complex=True)


def document_text(bronze: DataFrame) -> Column:
    """Return each document as JSON text, whether it is stored as a variant or a string."""
    return (
        to_json(DOCUMENT_COLUMN)
        if has_variant_documents(bronze)
        else col(DOCUMENT_COLUMN)
    )


def find_rejected_files(
    files: DataFrame, file_format: JsonFormat = STRICT
) -> DataFrame:
    """Return the files a load would reject, with the reason and raw bytes, without loading."""
    rejected = _validate_files(files, file_format).where(col("reason").isNotNull())
    return rejected.select(*_QUARANTINE_COLUMNS)


def staged_documents(files: DataFrame, file_format: JsonFormat = STRICT) -> DataFrame:
    """Return the bronze rows a load would append, without loading."""
    return _filter_loaded(_to_bronze_rows(_validate_files(files, file_format)))


def enforce_error_mode(rejected: DataFrame, on_error: str) -> None:
    """Raise ``LoadAborted`` if ``on_error`` is ``abort`` and any file was rejected."""
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}: {on_error!r}")
    if on_error == "abort" and (
        example := rejected.select("file_name", "reason").first()
    ):
        raise LoadAborted(
            f"{example.file_name} is refused as {example.reason}; nothing was loaded"
        )


class BronzeTable:
    """A table of loaded documents, with quarantined files in a separate partition.

    Both are stored in a single write, so loads are atomic and the table doubles as the load history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, partition_by=["status"])

    def documents(self) -> DataFrame:
        """Return one row per loaded document."""
        return _filter_loaded(self.table.read())

    def stream(self) -> DataFrame:
        """Stream documents as each load is committed."""
        return _filter_loaded(self.table.stream())

    def quarantine(self) -> DataFrame:
        """Return one row per skipped file, with the rejection reason and raw bytes."""
        skipped = self.table.read().where(col("status") == "SKIPPED")
        return skipped.withColumnRenamed("source_file", "file_name").select(
            *_QUARANTINE_COLUMNS
        )

    def uploads_in(self, folder: str) -> DataFrame:
        """Read a folder, reusing upload ids for known files and assigning higher ids to new ones."""
        stored = self.table.read().withColumnRenamed("source_file", "file_name")
        known_uploads = stored.withColumn(
            "upload_id", coalesce("upload_id", "bundle_id")
        )
        return read_folder(self.table.spark, folder, known=known_uploads)

    def load(
        self,
        files: DataFrame,
        file_format: JsonFormat = STRICT,
        on_error: str = "skip_file",
        label: str = "",
    ) -> None:
        """Append all files, including previously loaded ones, without a shuffle."""
        if on_error != "skip_file":
            enforce_error_mode(find_rejected_files(files, file_format), on_error)
        self.table.append(_to_bronze_rows(_validate_files(files, file_format)), label)

    def load_chosen(
        self,
        files: DataFrame,
        selected_ids: DataFrame,
        file_format: JsonFormat = STRICT,
        label: str = "",
    ) -> None:
        """Append files whose ``upload_id`` is in the materialized ``selected_ids``, with no shuffle."""
        chunks = filter_by_id_chunks(files, selected_ids.select("upload_id"))
        self.table.append(
            [_to_bronze_rows(_validate_files(chunk, file_format)) for chunk in chunks],
            label,
        )

    def load_new(
        self,
        files: DataFrame,
        file_format: JsonFormat = STRICT,
        on_error: str = "skip_file",
        identity: Sequence[str] = FILE_VERSION_KEYS,
    ) -> None:
        """Idempotently append files that are not yet loaded, deduplicated by ``identity``.

        Loaded files are not parsed again. Quarantined files are, as the format may have changed.
        Files are selected using only names and ids, so no document is shuffled.
        """
        if not self.table.exists() and "upload_id" in identity:
            self.load(files, file_format, on_error)
            return
        pending = materialize(self._unknown(files, identity))
        to_validate = (
            pending if on_error != "skip_file" else pending.where("is_doubtful")
        )
        chunks = filter_by_id_chunks(files, to_validate.select("upload_id"))
        rejected_chunks = (
            find_rejected_files(chunk, file_format).drop("content") for chunk in chunks
        )
        rejected = reduce(DataFrame.union, map(materialize, rejected_chunks))
        enforce_error_mode(rejected, on_error)

        # Group each rejected upload separately so deduplication never picks it over a valid copy.
        rejected_ids = rejected.select(
            "upload_id", col("upload_id").alias("refused_id")
        )
        selected = (
            pending.join(rejected_ids, "upload_id", "left")
            .where(isnull("refused_id") | ~col("is_quarantined"))
            .groupBy(struct(*identity), "refused_id")
            .agg(F.min("upload_id").alias("upload_id"))
        )
        self.load_chosen(files, materialize(selected.select("upload_id")), file_format)

    def adopt(self, bundles: DataFrame) -> None:
        """Import rows from a bronze table of JSON text, skipping existing ``bundle_id`` values.

        Unparsable text is kept as raw bytes. Text that exceeds the parser's limits fails the job,
        because it may be a valid bundle. No document is shuffled.
        """
        chunks = [bundles]
        if self.table.exists():
            missing_ids = bundles.select("bundle_id").join(
                self.documents(), "bundle_id", "left_anti"
            )
            chunks = filter_by_id_chunks(bundles, materialize(missing_ids))
        self.table.append([_bundles_to_bronze_rows(chunk) for chunk in chunks])

    def outcomes(
        self,
        files: DataFrame,
        version_before: int,
        identity: Sequence[str] = FILE_VERSION_KEYS,
    ) -> DataFrame:
        """Report each file's ``load_new`` outcome since table version ``version_before``.

        Returns the file's ``status`` (ALREADY_LOADED, SKIPPED, REPEAT or LOADED) and the current
        number of ``bronze_rows`` with the same ``identity`` key.
        """
        load_stats = (
            _filter_loaded(self.table.read_versioned())
            .withColumnRenamed("source_file", "file_name")
            .groupBy(*identity)
            .agg(
                count("*").alias("bronze_rows"),
                (F.min(VERSION_COLUMN) <= version_before).alias("was_known"),
                F.min("upload_id").alias("loaded_id"),
            )
        )
        skipped = (
            self.quarantine()
            .select("upload_id", lit(True).alias("was_skipped"))
            .distinct()
        )
        status = (
            when(col("was_known"), "ALREADY_LOADED")
            .when(col("upload_id") == col("loaded_id"), "LOADED")
            .when(col("was_skipped"), "SKIPPED")
            .otherwise("REPEAT")
        )
        return (
            salted_join(
                files.drop("content"), load_stats, identity, "upload_id", "left"
            )
            .join(skipped, "upload_id", "left")
            .select(
                "upload_id",
                "file_name",
                status.alias("status"),
                zeroifnull("bronze_rows").alias("bronze_rows"),
            )
        )

    def _unknown(self, files: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Find uploads that are not yet loaded, without reading their content.

        ``is_doubtful`` flags uploads that must be validated before selection: those marked
        ``is_quarantined`` and those sharing an ``identity`` key with another upload.
        """
        uploads = files.select(*dict.fromkeys(["upload_id", *identity]))
        loaded_keys = (
            self.documents()
            .withColumnRenamed("source_file", "file_name")
            .select(*identity)
        )
        key_counts = uploads.groupBy(*identity).count()
        missing_keys = key_counts.join(
            loaded_keys.distinct(), list(identity), "left_anti"
        )
        skipped = self.quarantine().select(
            "upload_id", lit(True).alias("is_quarantined")
        )
        return (
            salted_join(uploads, missing_keys, identity, "upload_id")
            .join(skipped.distinct(), "upload_id", "left")
            .fillna(False, ["is_quarantined"])
            .withColumn("is_doubtful", col("is_quarantined") | (col("count") > 1))
        )


def _validate_files(files: DataFrame, file_format: JsonFormat) -> DataFrame:
    """Parse files and add their size and checksum.

    ``content`` holds the raw bytes of a rejected file, or any retained text of a valid one.
    """
    retained_text = col("kept_text").cast("binary")
    columns = {
        "size_bytes": octet_length("content").cast("bigint"),
        "content_md5": md5("content"),
        "content": when(col("reason").isNull(), retained_text).otherwise(
            col("content")
        ),
    }
    return parse_files(files, file_format).withColumns(columns).drop("kept_text")


def _to_bronze_rows(validated_files: DataFrame) -> DataFrame:
    """Return one row per document in each valid file and one row per rejected file."""
    files_with_counts = validated_files.withColumn(
        "file_documents", array_size("documents")
    )
    df = explode_array(
        files_with_counts, "documents", "position", DOCUMENT_COLUMN, outer=True
    )
    is_rejected = col("reason").isNotNull()
    extra_document_id = when(col("position") > 0, xxhash64("upload_id", "position"))
    df = df.where(is_rejected | col("position").isNotNull()).withColumns(
        {
            "bundle_id": coalesce(extra_document_id, "upload_id"),
            "source_file": col("file_name"),
            "loaded_at": current_timestamp(),
            "content": when(extra_document_id.isNull(), col("content")),
            "status": when(is_rejected, "SKIPPED").otherwise("LOADED"),
        }
    )
    return _conform_to_schema(df)


def _bundles_to_bronze_rows(bundles: DataFrame) -> DataFrame:
    df = with_parsed_json(bundles, DOCUMENT_COLUMN, "parsed", stop_if_too_complex=True)
    unparsed_bytes = when(col("parsed").isNull(), col(DOCUMENT_COLUMN).cast("binary"))
    columns = {
        DOCUMENT_COLUMN: col("parsed"),
        "content": unparsed_bytes,
        "status": lit("LOADED"),
    }
    return _conform_to_schema(df.withColumns(columns))


def _filter_loaded(df: DataFrame) -> DataFrame:
    return df.where(col("status") == "LOADED").drop("status", "reason")


def _conform_to_schema(df: DataFrame) -> DataFrame:
    """Select exactly the bronze schema's columns, filling any missing from ``df`` with nulls."""
    schema = StructType.fromDDL(_SCHEMA)
    existing_columns = set(df.columns)
    missing_fields = [field for field in schema if field.name not in existing_columns]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(*schema.names)


def find_duplicate_documents(bronze: DataFrame) -> DataFrame:
    """Return one row per distinct file name and text, with its copy count and lowest ``bundle_id``.

    Rows are grouped by a SHA-256 digest of the full text to avoid shuffling documents.
    """
    digests = bronze.withColumn("digest", sha2(document_text(bronze), 256))
    return (
        digests.groupBy("source_file", "digest")
        .agg(
            F.min("bundle_id").alias("bundle_id"),
            count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select(
            "bundle_id", "source_file", "copies", "first_loaded_at", "last_loaded_at"
        )
    )
