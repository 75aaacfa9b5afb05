"""Data quality jobs that validate and profile source documents and model outputs."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.models.conditions import CONDITION_COLUMNS, conditions
from chartlake.models.entries import resource_entries
from chartlake.models.extract import ClinicalExtract
from chartlake.quality import dates, extensions, relationships, shapes, values
from chartlake.sources.catalog import read_bundles
from chartlake.sources.tables import Table
from chartlake.workspace import new_workspace_path


def date_cast_failures(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine values that cannot be cast to a date; if ``strict``, then fail if any exist."""
    quarantine = Table(spark, target or new_workspace_path(spark, "date-quarantine"))
    failures = quarantine.replace(dates.date_failures(read_bundles(spark, data_dir)))
    if strict:
        dates.require_valid_dates(failures)
    return failures


def condition_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check condition dates against each other and against the patient's birth and death dates."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir),
        ["patient_birth_dt", "patient_death_dt"],
        ["condition_id", "onset_dttm", "abatement_dttm"],
    )
    return dates.find_date_violations(extract.records, extract.condition_entries)


def relationship_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List orphaned, shared and condition-less patient ids, and quarantine the orphan rows."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), ["record_url"], CONDITION_COLUMNS
    )
    orphans = Table(spark, target or new_workspace_path(spark, "orphan-conditions"))
    orphans.replace(
        relationships.find_orphan_conditions(extract.records, extract.conditions)
    )
    return relationships.find_relationship_violations(
        extract.records, extract.conditions
    )


def conditions_by_subject_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between a condition's subject and the first entry of its bundle."""
    return relationships.check_subject_links(read_bundles(spark, data_dir))


def dropped_patient_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Patient entries that the patient model drops because a required array is missing."""
    return relationships.dropped_patient_entries(read_bundles(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from bronze to the report per load month to find fan-out or row loss."""
    return relationships.layer_counts(read_bundles(spark, data_dir))


def patient_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting values across a patient's records that the patient model must resolve."""
    return values.value_conflicts(read_bundles(spark, data_dir))


def patient_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw source fields of the patient model."""
    return values.profile_fields(read_bundles(spark, data_dir))


def extension_url_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the patients' extension URLs with those the patient model is configured to read."""
    return extensions.url_coverage(read_bundles(spark, data_dir))


def condition_code_dictionary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one preferred description per code, and report codes with inconsistent descriptions."""
    conditions_df = conditions(
        read_bundles(spark, data_dir), ["condition_cd", "condition_desc"]
    )
    dictionary = Table(spark, target or new_workspace_path(spark, "code-dictionary"))
    return dictionary.replace(values.build_code_dictionary(conditions_df))


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every JSON path and type per resource type to detect new fields and type conflicts."""
    return shapes.path_census(read_bundles(spark, data_dir))


def bundle_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one merged schema per resource type, for use as a typed projection."""
    return shapes.infer_schemas(resource_entries(read_bundles(spark, data_dir)))
