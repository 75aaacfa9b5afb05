"""Candidate pair generation from inverted lists, avoiding all-pairs joins of near-duplicates.

Each entry records that the set ``node`` of a given ``size`` is indexed in list ``key``
(``is_listed``), probes it (``is_probe``), or both. A probe matches indexed sets no larger than
itself, and ``reach`` is the largest set size that an entry can match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from chartlake.llm.frames import store
from chartlake.operators.skew import salted_join


def with_list_leaders(entries_df: DataFrame) -> DataFrame:
    """Keep entries of multi-set lists, adding the most ``typical`` indexed set as ``leader``."""
    lists_df = entries_df.groupBy("key").agg(
        max_by("node", when(col("is_listed"), col("typical"))).alias("leader"),
        bool_or("is_probe").alias("is_read"),
        (F.min("node") < F.max("node")).alias("is_shared"),
    )
    leaders_df = store(
        lists_df.where(col("is_shared") & col("leader").isNotNull()).drop("is_shared")
    )
    return store(entries_df.drop("typical").join(leaders_df, "key"))


def select_leader_pairs(entries_df: DataFrame) -> DataFrame:
    """Pair each set with the most frequent leader of its lists, excluding itself."""
    non_leaders_df = entries_df.where(col("node") != col("leader"))
    leader_counts_df = non_leaders_df.groupBy("node", "size", "leader").count()
    top_leaders_df = leader_counts_df.groupBy("node", "size").agg(
        max_by("leader", "count").alias("partner")
    )
    return _distinct_pairs(top_leaders_df)


def find_unresolved_entries(
    entries_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the entries of lists that still span multiple components in ``components_df``.

    Adds each entry's ``root``, its list's ``length``, and ``is_main``, which marks entries in the
    list's largest component.
    """
    labelled_df = entries_df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unresolved_df = store(
        labelled_df.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(max_by("root", "count"), F.sum("count"), count("*"))
        .toDF("key", "main", "length", "components")
        .where(col("components") > 1)
    )
    is_main = (col("root") == col("main")).alias("is_main")
    columns = [
        "key",
        "node",
        "size",
        "reach",
        "is_listed",
        "is_probe",
        "root",
        "length",
        is_main,
    ]
    return store(labelled_df.join(unresolved_df, "key").select(*columns))


def find_unconnected_pairs(entries_df: DataFrame) -> DataFrame:
    """Return size-compatible pairs of a probe and an indexed set that are not yet connected.

    Takes the output of ``find_unresolved_entries``. Each list is bucketed by set size, with separate
    buckets for its largest component. Probes prune whole buckets, so they are never joined to sets
    of an incompatible size, and no pairs are generated within the largest component.
    """
    bucket_key = struct("key", "size", "is_main").alias("shelf")
    indexed_df = entries_df.where("is_listed").select(
        bucket_key, "node", "reach", "root"
    )
    indexed_df = indexed_df.toDF("shelf", "partner", "partner_reach", "partner_root")
    buckets_df = store(
        indexed_df.groupBy("shelf").agg(F.max("partner_reach").alias("shelf_reach"))
    )
    is_candidate_bucket = (
        (col("key") == col("shelf.key"))
        & (col("shelf.size") <= least("size", "reach"))
        & (col("size") <= col("shelf_reach"))
        & ~(col("is_main") & col("shelf.is_main"))
    )
    probes_df = entries_df.where("is_probe").join(buckets_df, is_candidate_bucket)
    bucket_probes_df = store(probes_df.select("shelf", "node", "size", "root"))
    pairs_df = salted_join(
        bucket_probes_df, indexed_df, ["shelf"], "node", multiplies=True
    )
    return _distinct_pairs(
        pairs_df.where("root != partner_root AND size <= partner_reach")
    )


def _distinct_pairs(pairs_df: DataFrame) -> DataFrame:
    """Deduplicate pairs as (``one``, ``other``) in ascending order, keeping the maximum ``size``."""
    endpoints = least("node", "partner").alias("one"), greatest(
        "node", "partner"
    ).alias("other")
    return pairs_df.groupBy(*endpoints).agg(F.max("size").alias("size"))
