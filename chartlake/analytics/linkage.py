"""Record linkage: find patient ids that refer to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, struct

from chartlake.functions.projection import JsonNode
from chartlake.models.bundles import entry_rows, is_record
from chartlake.models.patient_fields import IDENTIFIER_TYPES
from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.operators.components import connected_components
from chartlake.operators.similarity import similar_pairs
from chartlake.operators.skew import with_group_aggregates
from chartlake.workspace import materialize

NAME_MATCH_COLUMNS = ("patient_birth_dt", "patient_first_nm", "patient_last_nm")


def cluster_patient_identities(bronze: DataFrame) -> DataFrame:
    """Cluster the patient ids that have a record into components connected by shared identifiers.

    Identifier values without a digit from 1 to 9 are placeholders and are ignored. Patients that
    share a value are linked to their minimum id rather than pairwise, so the edge count is linear.
    """

    def read_identifier(identifier: JsonNode) -> Column:
        return struct(
            identifier["type"]["text"].text().alias("type"),
            identifier["value"].text().alias("value"),
        )

    fields = {
        "identifiers": lambda entry: entry["resource"]["identifier"].map(
            read_identifier
        )
    }
    records = materialize(
        filter_non_null_patient_ids(entry_rows(bronze, fields, is_record)).select(
            "patient_id", "identifiers"
        )
    )
    identifiers = records.select("patient_id", inline("identifiers")).where(
        col("type").isin(*IDENTIFIER_TYPES.values()) & col("value").rlike("[1-9]")
    )
    edges = with_group_aggregates(
        identifiers.distinct(),
        ["type", "value"],
        "patient_id",
        first_holder=F.min("patient_id"),
    )
    components = connected_components(edges, "patient_id", "first_holder")
    members = components.union(components.select("root", "root").distinct()).toDF(
        "patient_id", "cluster_id"
    )
    clusters = with_group_aggregates(
        members, ["cluster_id"], "patient_id", cluster_size=count("*")
    )
    return (
        records.select("patient_id")
        .distinct()
        .join(clusters, "patient_id", "left")
        .select(
            "patient_id",
            coalesce("cluster_id", "patient_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def find_probable_duplicates(patients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return patient pairs with similar family names, blocking on birth date and first name."""
    blocking_keys = ["patient_birth_dt", "patient_first_nm"]
    return similar_pairs(
        patients, "patient_id", blocking_keys, "patient_last_nm", max_edits
    ).select(
        col("key_a").alias("patient_id_a"),
        col("key_b").alias("patient_id_b"),
        "patient_birth_dt",
        col("distance").alias("family_distance"),
    )
