"""Current-state tables holding the latest version of each patient and condition.

Every row stores a ``recency`` ordering key, so late-arriving or replayed loads never overwrite
newer data. A merge writes only rows that are new or more recent than the stored version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from chartlake.models.conditions import condition_entries
from chartlake.models.patients import filter_non_null_patient_ids, patient_records
from chartlake.sources.tables import KeyedTable

PATIENT_VALUES = (
    "patient_last_nm",
    "patient_first_nm",
    "patient_sex",
    "patient_city",
    "patient_marital_status",
    "patient_deceased_ind",
)
CONDITION_VALUES = ("condition_cd", "clinical_status", "onset_dttm", "abatement_dttm")


class CurrentPatients:
    """Table of the latest record for each patient id."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["patient_id"])

    def merge(self, bundles: DataFrame, staged: bool = False) -> None:
        """Upsert patients, preferring loaded over ``staged`` bundles on ``modified_at`` ties."""
        recency = struct(
            "modified_at",
            lit(not staged).alias("is_loaded"),
            "bundle_id",
            (-col("entry_pos")).alias("precedence"),
        )
        records = filter_non_null_patient_ids(patient_records(bundles, PATIENT_VALUES))
        self.table.merge_newest(
            records.select(
                "patient_id", "modified_at", *PATIENT_VALUES, recency.alias("recency")
            ),
            "recency",
        )

    def since(self, version: int) -> DataFrame:
        """Return all patients, marked INSERTED, UPDATED or KEPT relative to table ``version``."""
        action = (
            when(col("before").isNull(), "INSERTED")
            .when(col("recency") > col("before.recency"), "UPDATED")
            .otherwise("KEPT")
        )
        return self.table.compared_with(version).select(
            "patient_id", action.alias("action"), "modified_at", *PATIENT_VALUES
        )


class CurrentConditions:
    """Table of the latest entry for each patient id and condition id, including uncoded entries."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["patient_id", "condition_id"])

    def merge(self, bundles: DataFrame) -> None:
        """Upsert the conditions from ``bundles``."""
        entries = condition_entries(
            bundles, ["condition_id", "first_code", *CONDITION_VALUES[1:]]
        )
        updates = entries.withColumnRenamed("first_code", "condition_cd").select(
            *self.table.keys,
            "bundle_id",
            *CONDITION_VALUES,
            struct("modified_at", "bundle_id", "entry_pos").alias("recency"),
        )
        self.table.merge_newest(updates.dropna(subset=self.table.keys), "recency")

    def since(self, version: int) -> DataFrame:
        """Compare values with table ``version`` and mark rows INSERTED, UPDATED or UNCHANGED."""
        current_values = struct(*CONDITION_VALUES)
        previous_values = struct(*(f"before.{name}" for name in CONDITION_VALUES))
        action = (
            when(col("before").isNull(), "INSERTED")
            .when(current_values != previous_values, "UPDATED")
            .otherwise("UNCHANGED")
        )
        return self.table.compared_with(version).select(
            *self.table.keys, action.alias("action"), "bundle_id", *CONDITION_VALUES
        )
