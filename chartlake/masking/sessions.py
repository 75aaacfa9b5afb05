"""Replay report session logs to determine which values each read could access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from chartlake.masking.policies import PUBLIC_ROLE, MaskingPolicy, Masks
from chartlake.masking.views import mask_by_row
from chartlake.operators.sequences import Sequences, previous_value
from chartlake.operators.skew import salted_join


def resolve_read_roles(statements: DataFrame) -> DataFrame:
    """Return deduplicated reads, each with its session's active role at the time of the read."""
    role_change = when(col("kind") == "use_role", col("role_name"))
    sessions = Sequences.of(
        statements.distinct(), ["session_id"], ["issued_at", "statement_id"]
    )
    return (
        sessions.scan(current_role=previous_value(role_change))
        .rows.where(col("kind") == "read")
        .select(
            "statement_id",
            "session_id",
            "issued_at",
            coalesce("current_role", lit(PUBLIC_ROLE)).alias("role_name"),
            "patient_id",
        )
    )


def replay_reads(statements: DataFrame, patients: DataFrame, masks: Masks) -> DataFrame:
    """Join each read to its patient's columns, masked for the read's role.

    For reads with no matching patient, ``found`` is false and the patient columns are null.
    """
    patient_lookup = patients.withColumn("found", lit(True))
    reads = resolve_read_roles(statements).drop("issued_at")
    joined = salted_join(reads, patient_lookup, ["patient_id"], "statement_id", "left")
    is_matched = col("found").isNotNull()
    value_cols = [name for name in patients.columns if name != "patient_id"]
    return mask_by_row(joined, masks, "role_name").select(
        *reads.columns,
        is_matched.alias("found"),
        *(when(is_matched, col(name)).alias(name) for name in value_cols),
    )


def audit_disclosures(
    statements: DataFrame, patients: DataFrame, column: str, policy: MaskingPolicy
) -> DataFrame:
    """Summarize the reads left unmasked by ``policy``, per patient with a non-null ``column``."""
    disclosures = (
        resolve_read_roles(statements)
        .where(col("role_name").isin(*policy.allowed_roles))
        .groupBy("patient_id")
        .agg(
            count("*").alias("clear_reads"),
            count_distinct("session_id").alias("sessions"),
            F.min("issued_at").alias("first_read_at"),
            F.max("issued_at").alias("last_read_at"),
        )
    )
    return disclosures.join(
        patients.where(col(column).isNotNull()), "patient_id", "left_semi"
    )
