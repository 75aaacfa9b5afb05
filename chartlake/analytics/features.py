"""Sparse patient feature vectors with one dimension per condition code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, sort_array

from chartlake.models.conditions import patient_codes
from chartlake.operators.sequences import Sequences, row_number
from chartlake.operators.skew import salted_join
from chartlake.workspace import materialize


def build_code_features(conditions: DataFrame) -> tuple[DataFrame, int]:
    """Return a sparse vector for each patient with a code, and the total number of features.

    Each row has a ``code_count`` and the sorted feature indices in ``slots``. A code's index is
    its position among all distinct codes, so indices never collide.
    """
    patient_codes_df = materialize(patient_codes(conditions))
    codes = Sequences.of(
        patient_codes_df.select("condition_cd").distinct(), [], ["condition_cd"]
    )
    indexed_df = salted_join(
        patient_codes_df,
        codes.scan(place=row_number()).rows,
        ["condition_cd"],
        "patient_id",
    )
    vectors = indexed_df.groupBy("patient_id").agg(
        count("*").cast("int").alias("code_count"),
        sort_array(collect_list((col("place") - 1).cast("int"))).alias("slots"),
    )
    return vectors, codes.rows.count()
