"""Jobs that compute the gold reports."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartlake.lakehouse import build_lakehouse
from chartlake.masking.policies import PUBLIC_ROLE
from chartlake.models.conditions import CASE_COLUMNS, conditions
from chartlake.models.extract import ClinicalExtract
from chartlake.models.patients import patient_records
from chartlake.publishing import export_tables
from chartlake.reports import course, dashboard, population
from chartlake.sources.catalog import Sources, read_bundles
from chartlake.sources.paths import matching_paths
from chartlake.sources.tables import Table
from chartlake.workspace import new_workspace_path


def patients_by_condition_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count condition rows by patient sex and condition description, highest count first."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), ["patient_sex"], ["condition_desc"]
    )
    return dashboard.conditions_by_sex(extract.patients, extract.conditions)


def distinct_patients_by_condition_by_sex(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count distinct patients by sex and description, to show how duplicates inflate row counts."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), ["patient_sex"], ["condition_desc"]
    )
    return dashboard.distinct_patients_by(
        extract.patients, extract.conditions, "patient_sex"
    )


def top_conditions_by_city(
    spark: SparkSession, data_dir: str, target: str | None = None, top: int = 5
) -> DataFrame:
    """Write the most common conditions among each city's patients to a table."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), ["patient_city"], ["condition_desc"]
    )
    report = dashboard.top_conditions_by_city(extract.patients, extract.conditions, top)
    return Table(spark, target or new_workspace_path(spark, "top-conditions")).replace(
        report
    )


def patient_condition_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join condition rows to patient attributes (many-to-one) and write the result to a table."""
    patient_cols = ["patient_sex", "patient_city", "patient_state", "patient_birth_dt"]
    condition_cols = [
        "condition_id",
        "condition_cd",
        "condition_desc",
        "clinical_status",
        "onset_dttm",
    ]
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), patient_cols, condition_cols
    )
    joined = dashboard.join_patient_conditions(
        extract.patients, extract.conditions, "bundle_id"
    )
    table = Table(spark, target or new_workspace_path(spark, "patient-conditions"))
    return table.replace(joined.select("patient_id", *patient_cols, *condition_cols))


def files_to_report_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    role: str = PUBLIC_ROLE,
) -> DataFrame:
    """Run the full pipeline on the staged files and return the reports by sex and by city."""
    files = Sources(spark, data_dir).read("landing_files")
    lakehouse = build_lakehouse(
        spark, files, target or new_workspace_path(spark, "lakehouse"), role
    )
    return _union_reports(lakehouse.conditions_by_sex, lakehouse.conditions_by_city)


def report_tables_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    role: str = PUBLIC_ROLE,
    first_export_at: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Export the masked models and both reports as plain Parquet; return the exported reports.

    A new target is initialized with the bundles loaded before ``first_export_at``, then refreshed.
    """
    bundles = read_bundles(spark, data_dir)
    target = target or new_workspace_path(spark, "export")
    if not matching_paths(spark, f"{target}/patients"):
        export_tables(bundles.where(col("loaded_at") < first_export_at), target, role)
    exported = export_tables(bundles, target, role)
    return _union_reports(exported["conditions_by_sex"], exported["conditions_by_city"])


def _union_reports(by_sex: DataFrame, by_city: DataFrame) -> DataFrame:
    combined = by_sex.select(lit("by_sex"), "*").union(
        by_city.select(lit("by_city"), "*")
    )
    return combined.toDF("report", "group_value", "condition_desc", "patient_count")


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up by state, city and condition, with subtotals and distinct patient counts."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir),
        ["patient_state", "patient_city"],
        ["condition_desc"],
    )
    return dashboard.subtotals(extract.patients, extract.conditions)


def report_cross_filter(
    spark: SparkSession,
    data_dir: str,
    sex: str = "FEMALE",
    status: str = "ACTIVE",
    described_as: str = "CHRONIC",
) -> DataFrame:
    """Cross-filter patients by ``sex`` and conditions by ``status`` and description prefix."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir),
        ["patient_sex", "patient_city"],
        ["clinical_status", "condition_desc"],
    )
    condition_filter = (col("clinical_status") == status) & col(
        "condition_desc"
    ).startswith(described_as)
    return dashboard.cross_filter(
        extract.patients,
        extract.conditions,
        col("patient_sex") == sex,
        condition_filter,
    )


def condition_prevalence_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition code's prevalence among the distinct patients of each city."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), ["patient_city"], ["condition_cd"]
    )
    return population.prevalence_by_city(extract.patients, extract.conditions)


def conditions_by_city_of_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by code and by their city as of the condition's first report."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), ["patient_city"], ["condition_cd"]
    )
    return population.new_patients_by_historical_city(
        extract.records, extract.conditions
    )


def conditions_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by code, sex and ten-year age band at first onset."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir),
        ["patient_sex", "patient_birth_dt"],
        ["condition_cd", "onset_dttm"],
    )
    return population.age_bands(extract.patients, extract.conditions)


def life_years_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report adjusted life years and deaths by race and ethnicity."""
    records = patient_records(
        read_bundles(spark, data_dir), population.LIFE_YEAR_COLUMNS
    )
    return population.life_years_by_group(records)


def condition_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient count, condition row count and top condition per quarter-degree map cell."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir),
        ["patient_latitude", "patient_longitude"],
        ["condition_desc"],
    )
    return population.map_grid(extract.patients, extract.conditions)


def condition_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics per condition, including the exact median and 90th percentile."""
    return course.duration_stats(
        conditions(read_bundles(spark, data_dir), CASE_COLUMNS)
    )


def monthly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly affected patients by code and month, with running and trailing totals."""
    condition_rows = conditions(
        read_bundles(spark, data_dir), ["condition_cd", "onset_dttm"]
    )
    return course.monthly_new_patients(condition_rows)


def active_cases_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2020, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Count active cases and affected patients per code on the first day of each month."""
    condition_rows = conditions(read_bundles(spark, data_dir), CASE_COLUMNS)
    return course.active_by_month(condition_rows, first_month, last_month)


def condition_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a patient's closely spaced cases into episodes, so relapses do not count as new."""
    return course.episodes(conditions(read_bundles(spark, data_dir), CASE_COLUMNS))


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each patient's conditions into an ordered list for display on a patient page."""
    return course.timelines(conditions(read_bundles(spark, data_dir), CASE_COLUMNS))
