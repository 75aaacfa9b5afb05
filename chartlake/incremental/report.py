"""Incrementally maintained report of condition counts by a patient attribute."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, stack, struct, when, zeroifnull

from chartlake.models.bundles import record_recency
from chartlake.models.conditions import explode_codings
from chartlake.models.extract import extract_clinical_entries
from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.operators.selection import filter_by_id_chunks
from chartlake.operators.skew import filter_by_keys, with_group_aggregates
from chartlake.sources.tables import VERSION_COLUMN, Table


class IncrementalReport:
    """Maintains ``patient_count`` by condition description and each patient's latest ``attribute``.

    Each batch is parsed once into a ledger holding its counts and latest record per patient. The
    report is then updated with a delta: the current contribution of the batch's patients minus
    their previous one. When a patient's attribute changes, all their earlier rows move to the new
    group, and orphaned conditions are counted once their patient record arrives.

    Each report version is labelled with the last ledger version it includes. If a run fails between
    the two writes, the next update resumes from that version.
    """

    def __init__(self, spark: SparkSession, path: str, attribute: str):
        self.ledger = Table(spark, f"{path}/ledger")
        self.table = Table(spark, f"{path}/report")
        self.counted = Table(spark, f"{path}/counted", "bundle_id bigint")
        self._attribute = attribute
        self._groups = [attribute, "condition_desc"]

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.table.read()

    def add(self, bundles: DataFrame, label: str = "") -> None:
        """Add ``bundles`` to the report, unless a batch with this ``label`` was already added."""
        self.ledger.append(self._summarised(bundles), label)
        self._catch_up()

    def add_new(self, bronze: DataFrame) -> None:
        """Add the bundles whose ids no earlier call has processed, regardless of load time."""
        self._add_last_recorded(bronze)
        bundle_ids = bronze.select("bundle_id")
        self.counted.append(
            bundle_ids.join(self.counted.read(), "bundle_id", "left_anti")
        )
        self._add_last_recorded(bronze)

    def refresh(self, bronze: DataFrame) -> DataFrame:
        """Run ``add_new`` and return the groups whose counts changed."""
        before = self.read() if self.table.exists() else None
        self.add_new(bronze)

        after = self.read()
        before = after.limit(0) if before is None else before
        count_cols = ["count_before", "count_after"]
        return (
            before.withColumnRenamed("patient_count", "count_before")
            .unionByName(
                after.withColumnRenamed("patient_count", "count_after"),
                allowMissingColumns=True,
            )
            .groupBy(*self._groups)
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
            .where(col("count_before") != col("count_after"))
        )

    def compact(self) -> None:
        """Compact the ledger to one row per patient and description to speed up update scans."""
        self.ledger.replace(_aggregate_ledger(self.ledger.read()))
        self._catch_up()

    def _add_last_recorded(self, bronze: DataFrame) -> None:
        """Process the latest recorded batch of bundle ids, resuming an interrupted run if needed."""
        version = self.counted.version()
        if version and not self.ledger.has(label := f"counted-{version}"):
            bundle_ids = (
                self.counted.read_versioned()
                .where(col(VERSION_COLUMN) == version)
                .drop(VERSION_COLUMN)
            )
            self.ledger.append(
                list(map(self._summarised, filter_by_id_chunks(bronze, bundle_ids))),
                label,
            )
        self._catch_up()

    def _summarised(self, bundles: DataFrame) -> DataFrame:
        entries = filter_non_null_patient_ids(
            extract_clinical_entries(bundles, [self._attribute], ["condition_desc"])
        )
        record = struct(
            record_recency().alias("recency"), col(self._attribute).alias("value")
        )
        columns = {
            "rows": (col("is_condition") & isnotnull("coding_pos")).cast("int"),
            "newest": when(col("is_record"), record),
        }
        return _aggregate_ledger(
            explode_codings(entries, keep_uncoded=True).withColumns(columns)
        )

    def _catch_up(self) -> None:
        commits = self.table.commits()
        latest_version = self.ledger.version()
        applied_version = int(commits[-1].label) if commits else 0
        if applied_version == latest_version:
            return
        ledger = self.ledger.read_versioned()
        if applied_version and applied_version >= self.ledger.base_version():
            is_counted = col(VERSION_COLUMN) <= applied_version
            affected_keys = ledger.where(~is_counted).select("patient_id").distinct()
            counts = self.read().union(
                self._changes(filter_by_keys(ledger, affected_keys), is_counted)
            )
        else:
            counts = self._changes(ledger, is_counted=lit(False))
        report = counts.groupBy(*self._groups).agg(
            F.sum("patient_count").alias("patient_count")
        )
        self.table.replace(
            report.where(col("patient_count") > 0), label=str(latest_version)
        )

    def _changes(self, ledger: DataFrame, is_counted: Column) -> DataFrame:
        """Return deltas that add all rows under the latest record and retract previous counts."""
        per_description = ledger.groupBy("patient_id", "condition_desc").agg(
            F.sum("rows").alias("added"),
            F.max("newest").alias("newest"),
            F.sum(when(is_counted, -col("rows"))).alias("withdrawn"),
            F.max(when(is_counted, col("newest"))).alias("newest_counted"),
        )
        latest_records = {"now": F.max("newest"), "before": F.max("newest_counted")}
        deltas = stack(lit(2), "now", "added", "before", "withdrawn")
        return (
            with_group_aggregates(
                per_description, ["patient_id"], "condition_desc", **latest_records
            )
            .select("condition_desc", deltas.alias("record", "patient_count"))
            .dropna(subset=["record", "patient_count"])
            .select(
                col("record.value").alias(self._attribute),
                "condition_desc",
                "patient_count",
            )
        )


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("patient_id", "condition_desc").agg(
        F.sum("rows").alias("rows"), F.max("newest").alias("newest")
    )
