"""Jobs for record linkage, pattern mining, sketch-based estimation and model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, right

from chartlake.analytics import comorbidity, linkage, mortality, segments, sketches
from chartlake.models.conditions import conditions
from chartlake.models.extract import ClinicalExtract
from chartlake.models.patients import patients
from chartlake.sources.catalog import read_bundles
from chartlake.sources.tables import Table
from chartlake.workspace import new_workspace_path


def _read_condition_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conditions(read_bundles(spark, data_dir), ["condition_cd"])


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids of one person by transitively matching shared identifiers."""
    return linkage.cluster_patient_identities(read_bundles(spark, data_dir))


def similar_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate patients by fuzzy name matching."""
    names = patients(read_bundles(spark, data_dir), linkage.NAME_MATCH_COLUMNS)
    return linkage.find_probable_duplicates(names)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of conditions that co-occur in patients more often than expected by chance."""
    return comorbidity.find_frequent_code_pairs(_read_condition_codes(spark, data_dir))


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets from the patients' condition codes."""
    return comorbidity.find_frequent_code_sets(_read_condition_codes(spark, data_dir))


def approx_patients_per_condition(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write mergeable yearly sketches and use them to estimate distinct patients per code."""
    table = Table(spark, target or new_workspace_path(spark, "patient-sketches"))
    yearly_sketches = table.replace(
        sketches.build_yearly_patient_sketches(read_bundles(spark, data_dir))
    )
    return sketches.estimate_patient_counts(yearly_sketches)


def approx_onset_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of age at first onset for each condition."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir),
        ["patient_birth_dt"],
        ["condition_cd", "onset_dttm"],
    )
    return sketches.estimate_onset_age_quartiles(extract.records, extract.conditions)


def approx_common_conditions_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (city, condition) pairs without keeping a count for every pair."""
    return sketches.common_city_conditions(read_bundles(spark, data_dir))


def mortality_risk_model(
    spark: SparkSession, data_dir: str, held_out_endings: str = "0123"
) -> DataFrame:
    """Train a classifier on recorded deaths and score a holdout set chosen by last id character."""
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), mortality.RECORD_COLUMNS, ["condition_cd"]
    )
    is_held_out = right("patient_id", lit(1)).isin(*held_out_endings)
    return mortality.score_held_out(extract.records, extract.conditions, is_held_out)


def patient_condition_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into eight segments with similar sets of conditions."""
    return segments.segment_patients(_read_condition_codes(spark, data_dir))
