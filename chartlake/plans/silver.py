"""Jobs that flatten the bronze bundles into silver models and entry-level tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartlake.models import entries
from chartlake.models.conditions import labelled_codings
from chartlake.models.runner import CORE_MODELS, publish_model, run_models
from chartlake.sources.catalog import Sources, read_bundles
from chartlake.workspace import new_workspace_path


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the patient model, 33 columns per patient ID, as the view ``patients``."""
    return publish_model(Sources(spark, data_dir), "patients")


def silver_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the condition model, one row per coding, as the view ``conditions``."""
    return publish_model(Sources(spark, data_dir), "conditions")


def silver_clinical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish visits, observations, procedures, vaccines and allergies as ``clinical_events``."""
    return publish_model(Sources(spark, data_dir), "clinical_events")


def silver_model_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    models: Sequence[str] = CORE_MODELS,
) -> DataFrame:
    """Publish the given models, as tables if ``target`` is set, and return their counts."""
    return run_models(Sources(spark, data_dir), models, tables_at=target)


def entries_by_resource_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Explode each bundle once into an entry table partitioned by resource type."""
    path = target or new_workspace_path(spark, "entries")
    return entries.write_entry_table(read_bundles(spark, data_dir), path).select(
        "bundle_id",
        "entry_pos",
        "patient_id",
        "full_url",
        "resource_type",
        "request_url",
        "first_code",
    )


def flatten_patient_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each Patient resource into field/value rows without a predefined schema."""
    return entries.patient_field_values(
        entries.resource_entries(read_bundles(spark, data_dir))
    )


def flatten_sibling_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's identifiers, extensions and addresses into their Cartesian product."""
    return entries.sibling_combinations(read_bundles(spark, data_dir))


def flatten_codings_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode condition codings, keeping the uncoded conditions that the model drops."""
    return labelled_codings(read_bundles(spark, data_dir))


def patient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every address of every Patient entry with its lines and coordinates."""
    return entries.patient_addresses(read_bundles(spark, data_dir))
