"""Comorbidity analysis: condition codes that frequently co-occur in patients."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, try_divide

from chartlake.models.conditions import patient_codes
from chartlake.operators.itemsets import frequent_pairs, frequent_itemsets
from chartlake.workspace import materialize


def _group_codes_by_patient(conditions: DataFrame) -> tuple[DataFrame, int]:
    """Return patient-code pairs as (group, item) rows, and the number of patients with a code."""
    items_df = materialize(patient_codes(conditions).toDF("group", "item"))
    return items_df, items_df.select("group").distinct().count()


def find_frequent_code_pairs(conditions: DataFrame, min_patients: int = 3) -> DataFrame:
    """Return the code pairs shared by at least ``min_patients`` patients, with their ``lift``."""
    items_df, patient_count = _group_codes_by_patient(conditions)
    marginal_product = col("groups_a").cast("double") * col("groups_b")
    return frequent_pairs(items_df, min_patients).select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        col("groups_both").alias("patients_both"),
        col("groups_a").alias("patients_a"),
        col("groups_b").alias("patients_b"),
        (col("groups_both") * float(patient_count) / marginal_product).alias("lift"),
    )


def find_frequent_code_sets(
    conditions: DataFrame,
    min_patients: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return the code sets of any size that meet both ``min_patients`` and ``min_support``."""
    items_df, patient_count = _group_codes_by_patient(conditions)
    threshold = max(min_patients, math.ceil(patient_count * min_support))
    return frequent_itemsets(items_df, threshold).select(
        col("items").alias("codes"),
        array_size("items").alias("set_size"),
        col("groups").alias("patients"),
        try_divide("groups", lit(patient_count)).alias("support"),
    )
