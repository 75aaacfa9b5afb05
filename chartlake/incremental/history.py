"""Change history of addresses and clinical statuses, ordered by bundle modification time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from chartlake.models.bundles import entry_rows, is_record, load_order, record_recency
from chartlake.models.conditions import condition_entries
from chartlake.models.patient_fields import first_address_reader
from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.operators.choose import last_per_key
from chartlake.operators.sequences import (
    Sequences,
    next_value,
    previous_value,
    row_number,
)
from chartlake.sources.tables import KeyedTable
from chartlake.workspace import materialize

_TRACKED_ADDRESS = ("line1", "city", "state", "postal_cd")


def address_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 address history of each patient."""
    fields = {name: first_address_reader(name) for name in _TRACKED_ADDRESS}
    addresses = (
        filter_non_null_patient_ids(entry_rows(bronze, fields, is_record))
        .groupBy("patient_id", "modified_at")
        .agg(max_by(struct(*_TRACKED_ADDRESS), record_recency()).alias("address"))
    )
    versions = (
        Sequences.of(addresses, ["patient_id"], ["modified_at"])
        .scan(address_before=previous_value(col("address")))
        .where(~col("address").eqNullSafe(col("address_before")))
        .scan(version=row_number(), valid_to=next_value(col("modified_at")))
    )
    return versions.rows.select(
        "patient_id",
        col("version").cast("int"),
        "address.*",
        col("modified_at").alias("valid_from"),
        "valid_to",
    )


class StatusHistory:
    """Tracks each condition's clinical status and previous status at every modification time."""

    _CONDITION = ["patient_id", "condition_id"]

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [*self._CONDITION, "modified_at"])

    def add(self, bundles: DataFrame, label: str = "") -> None:
        """Upsert the statuses in ``bundles`` into the history, handling late-arriving data.

        Only the conditions in these bundles are resequenced, and only rows that are new or whose
        previous status changed are written.
        """
        entries = condition_entries(bundles, ["condition_id", "clinical_status"])
        statuses = entries.select(
            *self.table.keys, "clinical_status", load_order().alias("source")
        ).dropna()
        statuses = statuses.withColumns(
            {"status_before": lit(None).cast("string"), "is_new": lit(True)}
        )
        if self.table.exists():
            statuses = materialize(statuses)
            affected_keys = statuses.select(*self._CONDITION).distinct()
            existing = self.table.read_matching(affected_keys).withColumn(
                "is_new", lit(False)
            )
            statuses = statuses.unionByName(existing)

        deduplicated = last_per_key(statuses, self.table.keys, "source")
        sequenced = Sequences.of(deduplicated, self._CONDITION, ["modified_at"]).scan(
            predecessor=previous_value(col("clinical_status"))
        )
        predecessor_changed = ~col("predecessor").eqNullSafe(col("status_before"))
        updates = sequenced.rows.where(col("is_new") | predecessor_changed).select(
            *self.table.keys,
            "clinical_status",
            "source",
            col("predecessor").alias("status_before"),
        )
        self.table.upsert(updates, label)

    def changes(self) -> DataFrame:
        """Return one row per status transition."""
        return (
            self.table.read()
            .where(col("clinical_status") != col("status_before"))
            .select(
                *self._CONDITION,
                col("modified_at").alias("changed_at"),
                col("status_before").alias("old_status"),
                col("clinical_status").alias("new_status"),
            )
        )
