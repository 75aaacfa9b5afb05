"""Dashboard tables: condition row counts grouped by patient attributes.

``patients`` and ``conditions`` are the silver models, or projections with the required columns.
Conditions are pre-aggregated per patient to limit skew, so even a patient id with a third of all
rows contributes only one row per description to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    when,
    zeroifnull,
)

from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.operators.skew import hot_key_join
from chartlake.workspace import materialize


class DuplicatePatientError(Exception):
    """Raised when the patient side of a one-to-many join contains a duplicate patient id."""


def count_by_patient_and_description(conditions: DataFrame) -> DataFrame:
    """Count ``condition_rows`` per patient id and description."""
    grouped = filter_non_null_patient_ids(conditions).groupBy(
        "patient_id", "condition_desc"
    )
    return grouped.agg(count("*").alias("condition_rows"))


def conditions_by(
    patients: DataFrame, conditions: DataFrame, attribute: str
) -> DataFrame:
    """Return ``patient_count`` per patient attribute and description.

    This counts joined rows, so a condition with two codings or a bundle loaded twice counts twice.
    """
    counts = distinct_patients_by(patients, conditions, attribute)
    return counts.drop("patients").withColumnRenamed("condition_rows", "patient_count")


def conditions_by_attributes(
    patients: DataFrame, conditions: DataFrame, attributes: Sequence[str]
) -> list[DataFrame]:
    """Compute ``conditions_by`` for several attributes from a single materialized join."""
    joint_counts = materialize(
        count_by_patient_and_description(conditions)
        .join(patients, "patient_id")
        .groupBy(*attributes, "condition_desc")
        .agg(F.sum("condition_rows").alias("rows"))
    )
    total = F.sum("rows").alias("patient_count")
    return [
        joint_counts.groupBy(attribute, "condition_desc").agg(total)
        for attribute in attributes
    ]


def conditions_by_sex(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute ``conditions_by`` for patient sex, sorted by descending count."""
    counts = conditions_by(patients, conditions, "patient_sex")
    return counts.orderBy(desc("patient_count"), "patient_sex", "condition_desc")


def distinct_patients_by(
    patients: DataFrame, conditions: DataFrame, attribute: str
) -> DataFrame:
    """Count distinct ``patients`` and their ``condition_rows`` per attribute and description."""
    return (
        count_by_patient_and_description(conditions)
        .join(patients, "patient_id")
        .groupBy(attribute, "condition_desc")
        .agg(
            count("*").alias("patients"),
            F.sum("condition_rows").alias("condition_rows"),
        )
    )


def top_conditions_by_city(
    patients: DataFrame, conditions: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each city's ``top_n`` most frequent descriptions and its total over all descriptions."""
    described_conditions = conditions.where(col("condition_desc").isNotNull())
    counts = conditions_by(patients, described_conditions, "patient_city")
    city_totals = counts.groupBy(col("patient_city").alias("city")).agg(
        F.sum("patient_count").alias("city_total")
    )
    # With the rank as the only window function, Spark shuffles only each task's top N rows per city.
    rank_window = Window.partitionBy("patient_city").orderBy(
        desc("patient_count"), "condition_desc"
    )
    return (
        counts.withColumn("city_rank", row_number().over(rank_window))
        .where(col("city_rank") <= top_n)
        .join(city_totals, col("patient_city").eqNullSafe(col("city")))
        .withColumnRenamed("patient_count", "condition_count")
        .select(
            "patient_city",
            "city_rank",
            "condition_desc",
            "condition_count",
            "city_total",
        )
    )


def join_patient_conditions(
    patients: DataFrame, conditions: DataFrame, salt_column: str
) -> DataFrame:
    """Join each condition row to its patient, enforcing a one-to-many relationship.

    ``salt_column`` is the ``conditions`` column used to spread a hot key's rows across partitions.
    Raises ``DuplicatePatientError`` if duplicate patient ids would make the join fan out.
    """
    patients = materialize(patients)
    duplicate = patients.groupBy("patient_id").count().where(col("count") > 1).first()
    if duplicate:
        raise DuplicatePatientError(
            f"{duplicate['patient_id']} occurs {duplicate['count']} times"
        )
    return hot_key_join(conditions, patients, "patient_id", salt_column)


def totals_by(
    patients: DataFrame, conditions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count ``patients`` and their ``condition_rows``, grouped by the given patient columns."""
    return (
        filter_non_null_patient_ids(patients)
        .join(conditions.groupBy("patient_id").count(), "patient_id", "left")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("patients"),
            F.sum(zeroifnull("count")).alias("condition_rows"),
        )
    )


def subtotals(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Count rows and distinct patients at ``level`` 0 (all), 1 (state), 2 (city), 3 (description).

    Each patient has one city, so distinct patient counts are additive from cities up to the grand
    total and no level needs a distinct aggregate.
    """
    location_columns = ["patient_state", "patient_city"]
    row_total = F.sum("condition_rows").alias("condition_rows")
    joined = count_by_patient_and_description(conditions).join(patients, "patient_id")
    detail = joined.groupBy(*location_columns, "condition_desc").agg(
        lit(3).alias("level"), row_total, count("*").alias("patients")
    )
    per_patient = joined.groupBy("patient_id", *location_columns).agg(
        row_total, lit(1).alias("patients")
    )
    # Add a row of zeros so the rollup still emits a grand total for empty input.
    zero_row = patients.sparkSession.sql("SELECT 0L AS condition_rows, 0 AS patients")
    level = 2 - grouping("patient_state") - grouping("patient_city")
    rollup_totals = (
        per_patient.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*location_columns)
        .agg(
            level.cast("int").alias("level"),
            row_total,
            F.sum("patients").alias("patients"),
        )
        .where((col("level") == 0) | (col("patients") > 0))
    )
    return detail.unionByName(rollup_totals, allowMissingColumns=True).select(
        "level", *location_columns, "condition_desc", "condition_rows", "patients"
    )


def cross_filter(
    patients: DataFrame,
    conditions: DataFrame,
    patient_filter: Column,
    condition_filter: Column,
) -> DataFrame:
    """Count patients and rows per city matching the patient filter, the condition filter or both."""
    per_patient = conditions.groupBy("patient_id").agg(
        count("*").alias("all_rows"), count_if(condition_filter).alias("chosen_rows")
    )
    has_matching_condition = col("chosen_rows") > 0

    def sum_for_matching_patients(count_column: str) -> Column:
        return zeroifnull(F.sum(when(patient_filter, col(count_column))))

    return (
        filter_non_null_patient_ids(patients)
        .join(per_patient, "patient_id", "left")
        .groupBy("patient_city")
        .agg(
            count("*").alias("all_patients"),
            count_if(has_matching_condition).alias("patients_with_choice"),
            sum_for_matching_patients("all_rows").alias("rows_of_chosen_patients"),
            count_if(patient_filter & has_matching_condition).alias("both_patients"),
            sum_for_matching_patients("chosen_rows").alias("both_rows"),
        )
    )
