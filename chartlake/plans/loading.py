"""Jobs that list, validate and load staged files, and maintain the bronze table.

Every load also quarantines the files it skips, with the reason: see ``BronzeTable.quarantine``.
Rerunning a load with the same ``target`` appends only new uploads but reports on all input files.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartlake.functions.json_text import count_fields
from chartlake.functions.variants import text_at
from chartlake.models.bundles import describe_documents
from chartlake.operators.choose import preview
from chartlake.operators.selection import filter_by_id_chunks
from chartlake.sources.allowlists import extract_account_identifiers
from chartlake.sources.bronze import (
    DOCUMENT_COLUMN,
    UPLOAD_KEYS,
    BronzeTable,
    enforce_error_mode,
    find_rejected_files,
    find_duplicate_documents,
)
from chartlake.sources.catalog import Sources
from chartlake.sources.json_format import STRICT, JsonFormat
from chartlake.sources.stages import directory_listing, read_folder
from chartlake.sources.sync import sync_folder, sync_history, upload_files
from chartlake.sources.tables import Table
from chartlake.workspace import expiring_steps, materialize, new_workspace_path


def _read_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).read("landing_files")


def _load_and_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    file_format: JsonFormat,
    report: Callable[[BronzeTable], DataFrame],
    folder: str | None = None,
) -> DataFrame:
    """Load new files into bronze and return the ``report`` rows for all input files."""
    bronze = BronzeTable(spark, target or new_workspace_path(spark, "bronze"))
    files = bronze.uploads_in(folder) if folder else _read_staged_files(spark, data_dir)
    table_existed = bronze.table.exists()
    bronze.load_new(files, file_format, identity=UPLOAD_KEYS)
    report_df = report(bronze)
    return (
        report_df.join(files.select("upload_id"), "upload_id")
        if table_existed
        else report_df
    )


def _make_document_report(*columns: Column | str) -> Callable[[BronzeTable], DataFrame]:
    return lambda bronze: describe_documents(bronze.documents()).select(
        "upload_id", *columns
    )


def stage_directory_listing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the JSON files in each landing area, or in ``folder``, with size, time and checksum."""
    return directory_listing(
        read_folder(spark, folder) if folder else _read_staged_files(spark, data_dir)
    )


def bronze_load_skip_file(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load staged files, or those in ``folder``, in strict mode and return each file's status."""

    def build_status_report(bronze: BronzeTable) -> DataFrame:
        file_name = col("source_file").alias("file_name")
        status = lit("LOADED").alias("status")
        loaded = _make_document_report(
            file_name, status, "root_kind", "patient_id", "entry_count"
        )(bronze)
        skipped = bronze.quarantine().selectExpr(
            "upload_id", "file_name", "'SKIPPED' AS status"
        )
        return loaded.unionByName(skipped, allowMissingColumns=True)

    return _load_and_report(
        spark, data_dir, target, STRICT, build_status_report, folder
    )


def bronze_load_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only the staged files that are not yet in bronze, so reruns are idempotent."""
    sources = Sources(spark, data_dir)
    bronze = BronzeTable(spark, target or new_workspace_path(spark, "bronze"))
    if not bronze.table.exists():
        bronze.adopt(sources.read("bundles"))
    files = sources.read("landing_files")
    previous_version = bronze.table.version()
    bronze.load_new(files)
    return bronze.outcomes(files, previous_version)


def landing_folder_sync(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_run_at: datetime = datetime(2025, 1, 16, tzinfo=UTC),
) -> DataFrame:
    """Upload the staged files to landing folders and incrementally load new or replaced files.

    The first run syncs the uploads made before ``first_run_at``, and the next run syncs the rest.
    """
    target = target or new_workspace_path(spark, "landing")
    bronze = BronzeTable(spark, f"{target}/bronze")
    landing_dir = f"{target}/landing"
    files = _read_staged_files(spark, data_dir)
    in_first_run = col("uploaded_at") < first_run_at
    for batch_filter in (
        [~in_first_run] if bronze.table.exists() else [in_first_run, ~in_first_run]
    ):
        with expiring_steps(spark):
            upload_files(files.where(batch_filter), landing_dir)
            sync_folder(bronze, landing_dir)
    return sync_history(
        bronze, text_at(col(DOCUMENT_COLUMN), "$.entry[0].fullUrl").alias("patient_id")
    )


def load_validation_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    on_error: str = "skip_file",
) -> DataFrame:
    """Quarantine the files that a load would reject, or fail on any if ``on_error="abort"``."""
    rejected = find_rejected_files(_read_staged_files(spark, data_dir))
    enforce_error_mode(rejected, on_error)
    quarantine = Table(
        spark, target or new_workspace_path(spark, "quarantine")
    ).replace(rejected)
    return quarantine.select("upload_id", "file_name", "reason", "size_bytes")


def load_strip_outer_array(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load files with a top-level array of bundles as one bronze row per element."""
    report = _make_document_report("position", "root_kind", "patient_id", "entry_count")
    return _load_and_report(
        spark, data_dir, target, JsonFormat(strip_outer_array=True), report
    )


def load_multi_document_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load JSON Lines files alongside single-document files; each file loads atomically."""
    report = _make_document_report(
        "position", "file_documents", "patient_id", "entry_count"
    )
    return _load_and_report(
        spark, data_dir, target, JsonFormat(document_per_line=True), report
    )


def load_lenient_format(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load files, repairing duplicate keys and invalid UTF-8, and flag the repaired files."""
    file_format = JsonFormat(replace_invalid_utf8=True, allow_duplicate_keys=True)
    report = _make_document_report(
        "had_bad_utf8",
        "had_duplicate_key",
        "patient_id",
        text_at(col(DOCUMENT_COLUMN), "$.entry[0].resource.name[0].family").alias(
            "family"
        ),
        text_at(col(DOCUMENT_COLUMN), "$.entry[0].resource.gender").alias("gender"),
        "entry_count",
    )
    return _load_and_report(spark, data_dir, target, file_format, report)


def load_strip_null_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load documents with null fields stripped, and return each one with its field counts."""
    file_format = JsonFormat(strip_null_values=True, keep_text=True)
    text = col("content").cast("string")
    field_count = count_fields(text).alias("fields_kept")
    report = _make_document_report(
        "fields_removed", field_count, text.alias("document")
    )
    return _load_and_report(spark, data_dir, target, file_format, report)


def bronze_preview(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return a deterministic preview of the first ``size`` bronze rows, unmodified."""
    return preview(Sources(spark, data_dir).read("bundles"), "bundle_id", size)


def bronze_compact_repeats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of bronze, since duplicate documents inflate condition counts."""
    bronze = Sources(spark, data_dir).read("bundles")
    deduplicated = materialize(find_duplicate_documents(bronze))
    compacted = Table(spark, target or new_workspace_path(spark, "compacted-bronze"))
    compacted.replace(filter_by_id_chunks(bronze, deduplicated.select("bundle_id")))
    return deduplicated


def account_identifier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account's identifier from the regionless host in its endpoint list."""
    return extract_account_identifiers(
        Sources(spark, data_dir).read("account_allowlists")
    )
