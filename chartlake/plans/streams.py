"""Streaming jobs that process all available input into a table, stop, and return the table.

Rerunning a job with the same ``target`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartlake.incremental.history import StatusHistory
from chartlake.incremental.report import IncrementalReport
from chartlake.models.bundles import describe_documents
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.catalog import Sources
from chartlake.sources.tables import KeyedTable, Table
from chartlake.streaming import feeds
from chartlake.workspace import new_workspace_path


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each new file into bronze exactly once and quarantine invalid files."""
    bronze = BronzeTable(spark, target or new_workspace_path(spark, "bronze"))
    feeds.ingest_files(
        Sources(spark, data_dir).stream("landing_files"), bronze
    ).awaitTermination()
    return describe_documents(bronze.documents()).select(
        col("source_file").alias("file_name"),
        "content_md5",
        "patient_id",
        "entry_count",
    )


def stream_silver_conditions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append conditions to a silver table, deduplicating reloads and unchanged resends."""
    table = Table(spark, target or new_workspace_path(spark, "conditions"))
    feeds.append_conditions(
        Sources(spark, data_dir).stream("bundles"), table
    ).awaitTermination()
    return table.read()


def stream_masked_patients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the current patient records into a table masked for the public role."""
    table = KeyedTable(
        spark, target or new_workspace_path(spark, "masked-patients"), ["patient_id"]
    )
    bundles = Sources(spark, data_dir).stream("bundles")
    feeds.upsert_masked_patients(bundles, table).awaitTermination()
    return table.read()


def stream_condition_sex_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the report by sex and condition, handling late-arriving patients."""
    report = IncrementalReport(
        spark, target or new_workspace_path(spark, "sex-report"), "patient_sex"
    )
    feeds.update_report(
        Sources(spark, data_dir).stream("bundles"), report
    ).awaitTermination()
    return report.read()


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the feed's documents, entries, conditions and late loads by modification date."""
    table = KeyedTable(
        spark, target or new_workspace_path(spark, "daily-arrivals"), ["modified_day"]
    )
    feeds.count_daily_arrivals(
        Sources(spark, data_dir).stream("bundles"), table
    ).awaitTermination()
    return table.read()


def stream_condition_status_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect when a condition's clinical status changes between versions of a bundle."""
    history = StatusHistory(
        spark, target or new_workspace_path(spark, "status-history")
    )
    feeds.track_statuses(
        Sources(spark, data_dir).stream("bundles"), history
    ).awaitTermination()
    return history.changes()
