"""Jobs that update a stored table. Each builds its target first if it does not exist."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartlake.incremental.current import CurrentConditions, CurrentPatients
from chartlake.incremental.history import address_history
from chartlake.incremental.report import IncrementalReport
from chartlake.sources.bronze import staged_documents
from chartlake.sources.catalog import Sources, read_bundles
from chartlake.sources.tables import Table
from chartlake.workspace import new_workspace_path


def patients_upsert_newest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert staged files into current patients; late-arriving files never overwrite newer data."""
    sources = Sources(spark, data_dir)
    current = CurrentPatients(
        spark, target or new_workspace_path(spark, "current-patients")
    )
    if not current.table.exists():
        current.merge(sources.read("bundles"))
    current.table.compact_if_fragmented()
    previous_version = current.table.version()
    current.merge(staged_documents(sources.read("landing_files")), staged=True)
    return current.since(previous_version)


def conditions_upsert_newest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    loaded_since: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert the bundles loaded at or after ``loaded_since`` into the current conditions table."""
    bronze = read_bundles(spark, data_dir)
    is_recent = col("loaded_at") >= loaded_since
    current = CurrentConditions(
        spark, target or new_workspace_path(spark, "current-conditions")
    )
    if not current.table.exists():
        current.merge(bronze.where(~is_recent))
    current.table.compact_if_fragmented()
    previous_version = current.table.version()
    current.merge(bronze.where(is_recent))
    return current.since(previous_version)


def patient_address_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each patient's address history (SCD Type 2) for point-in-time reporting by city."""
    history = Table(spark, target or new_workspace_path(spark, "address-history"))
    return history.replace(address_history(read_bundles(spark, data_dir)))


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_build_until: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Incrementally refresh the conditions-by-city report and return the changed rows."""
    bronze = read_bundles(spark, data_dir)
    report = IncrementalReport(
        spark, target or new_workspace_path(spark, "city-report"), "patient_city"
    )
    if not report.ledger.exists():
        report.add_new(bronze.where(col("loaded_at") < first_build_until))
    return report.refresh(bronze)
