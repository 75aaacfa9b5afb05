"""Referential integrity checks and row count reconciliation for patients and conditions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_distinct,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from chartlake.functions.dates import utc_day
from chartlake.functions.projection import JsonNode, Reader
from chartlake.models.bundles import (
    bundle_rows,
    entry_rows,
    is_condition,
    is_patient,
    is_record,
    is_array_missing_or_empty,
)
from chartlake.models.conditions import condition_fields
from chartlake.operators.flatten import explode_structs
from chartlake.operators.skew import salted_join
from chartlake.workspace import materialize


def find_relationship_violations(
    records: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Find patient IDs that violate the one-to-many relationship, with their first failed check."""
    record_counts = records.groupBy("patient_id").agg(
        F.count("*").alias("records"), count_distinct("record_url").alias("persons")
    )
    condition_counts = conditions.groupBy("patient_id").agg(
        F.count("*").alias("condition_rows")
    )
    count_cols = ["records", "persons", "condition_rows"]
    problem = (
        when(col("patient_id").isNull(), "NULL_ID")
        .when(col("records") == 0, "ORPHAN_CONDITIONS")
        .when(col("persons") > 1, "SHARED_ID")
        .when(col("condition_rows") == 0, "NO_CONDITIONS")
    )
    return (
        record_counts.unionByName(condition_counts, allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .select("patient_id", problem.alias("problem"), *count_cols)
        .where(col("problem").isNotNull())
    )


def find_orphan_conditions(records: DataFrame, conditions: DataFrame) -> DataFrame:
    """Find condition rows excluded from reports because their patient ID is null or unmatched."""
    patient_ids = records.select("patient_id").distinct()
    return salted_join(
        conditions, patient_ids, ["patient_id"], "bundle_id", "left_anti"
    )


def check_subject_links(bronze: DataFrame) -> DataFrame:
    """Check whether each condition's subject is a known patient and matches its bundle's patient."""
    fields = {
        "is_patient": is_patient,
        "is_condition": is_condition,
        "full_url": lambda entry: entry["fullUrl"].text(),
        **condition_fields(["subject_id"]),
    }
    entries = materialize(
        entry_rows(bronze, fields).where("is_patient OR is_condition")
    )
    subjects = entries.where("is_patient").select(
        col("full_url").alias("subject_id"), lit(True).alias("resolves")
    )
    status = (
        when(col("subject_id").isNull(), "NO_SUBJECT")
        .when(col("resolves").isNull(), "UNRESOLVED")
        .when(col("subject_id") == col("patient_id"), "SAME")
        .otherwise("OTHER_PATIENT")
    )
    joined = salted_join(
        entries.where("is_condition"),
        subjects.distinct(),
        ["subject_id"],
        "bundle_id",
        "left",
    )
    return joined.select(
        "bundle_id",
        "entry_pos",
        col("full_url").alias("condition_id"),
        "subject_id",
        col("patient_id").alias("bundle_patient_id"),
        status.alias("link_status"),
    )


def _entry_count_reader(predicate: Reader) -> Reader:
    return lambda entries: entries.where(predicate).length()


def dropped_patient_entries(bronze: DataFrame) -> DataFrame:
    """Return the Patient entries that do not qualify as patient records.

    ``rescued`` is true if a valid record exists with the same patient ID.
    """
    flag_to_field = {
        f"lacks_{field}": field for field in ("identifier", "extension", "address")
    }

    def flag_missing_fields(entry: JsonNode) -> Column:
        flags = struct(
            *(
                is_array_missing_or_empty(entry, field).alias(flag)
                for flag, field in flag_to_field.items()
            )
        )
        return when(is_patient(entry) & ~is_record(entry), flags)

    fields = {
        "gaps": lambda entries: entries.map(flag_missing_fields),
        "records": _entry_count_reader(is_record),
        "condition_entries": _entry_count_reader(is_condition),
    }
    bundles = materialize(bundle_rows(bronze, fields, keep=("bundle_id",)))
    dropped_entries = explode_structs(bundles, "gaps", "entry_pos").dropna(
        subset=list(flag_to_field)
    )
    ids_with_records = bundles.where("records > 0").select(
        "patient_id", lit(True).alias("rescued")
    )
    return (
        salted_join(
            dropped_entries,
            ids_with_records.distinct(),
            ["patient_id"],
            "bundle_id",
            "left",
        )
        .fillna(False, ["rescued"])
        .select(
            "bundle_id",
            "entry_pos",
            "patient_id",
            *flag_to_field,
            "rescued",
            "condition_entries",
        )
    )


def layer_counts(bronze: DataFrame) -> DataFrame:
    """Count rows at each pipeline stage, from bronze to the report, by UTC load month."""

    def count_condition_rows(entries: JsonNode) -> Column:
        coding_counts = entries.where(is_condition).map(
            lambda entry: entry["resource"]["code"]["coding"].length()
        )
        return zeroifnull(
            aggregate(coding_counts, lit(0), lambda total, count: total + count)
        )

    count_readers = {
        "bundle_rows": lambda entries: lit(1),
        "empty_bundles": lambda entries: (entries.length() == 0).cast("int"),
        "entries": JsonNode.length,
        "patient_entries": _entry_count_reader(is_patient),
        "records": _entry_count_reader(is_record),
        "condition_entries": _entry_count_reader(is_condition),
        "condition_rows": count_condition_rows,
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_readers]
    # The window input is pre-aggregated to one row per patient and month, regardless of the
    # number of bundles.
    has_record = F.max("records").over(Window.partitionBy("patient_id")) > 0
    reported_rows = when(
        col("patient_id").isNotNull() & has_record, col("condition_rows")
    )
    return (
        bundle_rows(bronze, count_readers)
        .groupBy("patient_id", trunc(utc_day("loaded_at"), "month").alias("load_month"))
        .agg(*sum_exprs)
        .withColumn("reported_rows", reported_rows.otherwise(0))
        .groupBy("load_month")
        .agg(*sum_exprs, F.sum("reported_rows").alias("reported_rows"))
    )
