"""Population reports by location, age and demographic group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    max_by,
    struct,
    when,
)

from chartlake.functions.dates import completed_years
from chartlake.functions.variants import to_number
from chartlake.models.bundles import record_recency
from chartlake.models.conditions import first_onsets, patient_codes
from chartlake.models.patient_fields import format_pivoted_value
from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.operators.choose import most_frequent
from chartlake.operators.sequences import Sequences, previous_value
from chartlake.operators.skew import with_group_aggregates
from chartlake.reports.dashboard import count_by_patient_and_description

_DEMOGRAPHIC_GROUP = ("patient_core_race", "patient_core_ethnicity")
_QALY = "patient_quality_adjusted_life_years"
_DALY = "patient_disability_adjusted_life_years"
LIFE_YEAR_COLUMNS = (*_DEMOGRAPHIC_GROUP, _QALY, _DALY, "patient_death_dt")


def prevalence_by_city(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute each code's prevalence per city and its ratio to the overall prevalence."""
    patient_cities = filter_non_null_patient_ids(patients).select(
        "patient_id", "patient_city"
    )
    city_totals = patient_cities.groupBy(col("patient_city").alias("city")).agg(
        count("*").alias("city_patients")
    )
    counts = (
        patient_codes(conditions)
        .join(patient_cities, "patient_id")
        .groupBy("patient_city", "condition_cd")
        .agg(count("*").alias("patients"))
    )
    code_total = F.sum("patients")
    counts_with_totals = with_group_aggregates(
        counts, ["condition_cd"], "patient_city", everywhere=code_total
    )
    prevalence = col("patients") / col("city_patients")
    overall_prevalence = (
        col("everywhere") / city_totals.select(F.sum("city_patients")).scalar()
    )
    return counts_with_totals.join(
        city_totals, col("patient_city").eqNullSafe(col("city"))
    ).select(
        "patient_city",
        "condition_cd",
        "patients",
        "city_patients",
        prevalence.alias("prevalence"),
        (prevalence / overall_prevalence).alias("relative_prevalence"),
    )


def new_patients_by_historical_city(
    records: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count patients per code and city of residence at the time the code was first reported.

    The city comes from the patient's latest record as of that time, or is null if none existed.
    Records and first reports are unioned into one timeline per patient to avoid a range join.
    """
    residences = (
        filter_non_null_patient_ids(records)
        .groupBy("patient_id", "modified_at")
        .agg(max_by(struct("patient_city"), record_recency()).alias("residence"))
    )
    first_reports = (
        conditions.dropna(subset=["patient_id", "condition_cd"])
        .groupBy("patient_id", "condition_cd")
        .agg(F.min("modified_at").alias("modified_at"))
    )
    # Residence rows have a null code, so they sort before reports with the same timestamp.
    events = residences.unionByName(first_reports, allowMissingColumns=True)
    return (
        Sequences.of(events, ["patient_id"], ["modified_at", "condition_cd"])
        .scan(home=previous_value(col("residence")))
        .rows.where(col("condition_cd").isNotNull())
        .groupBy("home.patient_city", "condition_cd")
        .agg(count("*").alias("new_patients"))
    )


def age_bands(
    patients: DataFrame, conditions: DataFrame, max_band: int = 90
) -> DataFrame:
    """Count patients per code, sex and decade of age at first onset (null if unknown or negative)."""
    birth = col("patient_birth_dt")
    onset = col("first_onset")
    age = completed_years(birth, onset)
    band = when(onset >= birth, least(age - age % 10, lit(max_band)))
    return (
        first_onsets(conditions)
        .join(patients, "patient_id")
        .groupBy("condition_cd", "patient_sex", band.alias("age_band"))
        .agg(count("*").alias("patients"))
    )


def life_years_by_group(records: DataFrame) -> DataFrame:
    """Aggregate patients, deaths and mean adjusted life years by race and ethnicity.

    Life years match the patient model, which takes the lexicographic minimum, so 10 precedes 9.5.
    The input is ``records`` because a death date in any record marks the patient as deceased.
    """
    per_patient = (
        filter_non_null_patient_ids(records)
        .groupBy("patient_id")
        .agg(
            *(
                format_pivoted_value(name, F.min(name)).alias(name)
                for name in _DEMOGRAPHIC_GROUP
            ),
            to_number(F.min(_QALY)).alias("qaly"),
            to_number(F.min(_DALY)).alias("daly"),
            F.max("patient_death_dt").alias("death"),
        )
    )
    return per_patient.groupBy(*_DEMOGRAPHIC_GROUP).agg(
        count("*").alias("patients"),
        count("death").alias("deceased"),
        count("qaly").alias("with_qaly"),
        avg("qaly").alias("mean_qaly"),
        avg("daly").alias("mean_daly"),
    )


def map_grid(
    patients: DataFrame, conditions: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Return patient and condition row counts and the most frequent description per grid cell."""
    cell_keys = ["lat_cell", "lon_cell"]
    latitude = col("patient_latitude")
    longitude = col("patient_longitude")
    patient_cells = (
        filter_non_null_patient_ids(patients)
        .where((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180))
        .select(
            "patient_id",
            floor(latitude * cells_per_degree).cast("int").alias("lat_cell"),
            floor(longitude * cells_per_degree).cast("int").alias("lon_cell"),
        )
    )
    condition_stats = (
        count_by_patient_and_description(conditions)
        .join(patient_cells, "patient_id")
        .groupBy(*cell_keys, "condition_desc")
        .agg(F.sum("condition_rows").alias("rows"))
        .groupBy(*cell_keys)
        .agg(
            F.sum("rows").alias("condition_rows"),
            most_frequent("condition_desc", "rows").alias("top_condition"),
        )
    )
    patient_counts = patient_cells.groupBy(*cell_keys).agg(count("*").alias("patients"))
    return patient_counts.join(condition_stats, cell_keys, "left").fillna(
        0, ["condition_rows"]
    )
