"""Frequent pair and frequent itemset mining.

Both operators take ``members_df``: a materialized table of distinct, non-null
(``group``, ``item``) rows. An itemset's *support* is the number of groups that contain it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_repeat,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from chartlake.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from chartlake.workspace import materialize

_MAX_EXCLUDED_ITEMS = 16
_ITEMS_PER_CHUNK = 64


def frequent_pairs(
    members_df: DataFrame, min_support: int, block_size: int = 64
) -> DataFrame:
    """Return the item pairs that occur in at least ``min_support`` groups, with exact counts.

    The output columns are ``item_a`` < ``item_b``, ``groups_both``, ``groups_a`` and ``groups_b``.

    Fewer than ``min_support`` groups cannot make a pair frequent on their own. Up to
    ``min_support - 1`` of the largest groups, such as one containing every item, are therefore
    excluded from candidate generation and only counted towards pairs generated by other groups.
    Infrequent items are also pruned before candidate generation.
    """
    sizes_df = members_df.groupBy("group").count().orderBy(desc("count"), "group")
    largest_groups = [
        row["group"] for row in sizes_df.take(min(min_support - 1, _MAX_EXCLUDED_ITEMS))
    ]
    is_excluded = col("group").isin(largest_groups)
    frequent_items_df = materialize(
        members_df.groupBy("item")
        .agg(
            count("*").alias("groups"),
            collect_list(when(is_excluded, col("group"))).alias("set_aside"),
        )
        .where(col("groups") >= min_support)
    )
    pruned_df = salted_join(
        members_df.where(~is_excluded),
        frequent_items_df,
        ["item"],
        "group",
        "left_semi",
    )

    def suffix_item_columns(suffix: str) -> DataFrame:
        return frequent_items_df.toDF(
            *(f"{name}_{suffix}" for name in frequent_items_df.columns)
        )

    pair_support = col("count") + array_size(
        array_intersect("set_aside_a", "set_aside_b")
    )
    return (
        _count_pairs(pruned_df, block_size)
        .join(suffix_item_columns("a"), "item_a")
        .join(suffix_item_columns("b"), "item_b")
        .select(
            "item_a",
            "item_b",
            pair_support.alias("groups_both"),
            "groups_a",
            "groups_b",
        )
        .where(col("groups_both") >= min_support)
    )


def _count_pairs(members_df: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences in blocks, so that no row or task holds an entire large group."""
    block_counts_df = with_group_aggregates(
        members_df, ["group"], "item", blocks=ceil(count("*") / block_size)
    )
    blocks_df = materialize(
        block_counts_df.groupBy(
            "group", "blocks", pmod(xxhash64("item"), "blocks").alias("block")
        ).agg(collect_list("item").alias("items"))
    )
    within_block_df = blocks_df.select(
        "items", posexplode("items").alias("index", "one")
    ).select("one", F.slice("items", 1, col("index")).alias("others"))
    lower_blocks_df = blocks_df.where(col("block") < col("blocks") - 1).select(
        "group",
        "items",
        col("block").alias("low"),
        explode(sequence(col("block") + 1, col("blocks") - 1)).alias("high"),
    )
    upper_blocks_df = blocks_df.where(col("block") > 0).select(
        "group",
        col("items").alias("others"),
        explode(sequence(lit(0), col("block") - 1)).alias("low"),
        col("block").alias("high"),
    )
    join_keys = ["group", "low", "high"]
    cross_block_df = (
        lower_blocks_df.repartition(get_shuffle_partitions(members_df), *join_keys)
        .join(upper_blocks_df.hint("merge"), join_keys)
        .select(explode("items").alias("one"), "others")
    )
    return (
        within_block_df.unionByName(cross_block_df)
        .select("one", explode("others").alias("other"))
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .count()
    )


def frequent_itemsets(members_df: DataFrame, min_support: int) -> DataFrame:
    """Return every itemset meeting ``min_support``, as sorted ``items`` and a ``groups`` count.

    Itemsets grow by one item per iteration. A group generates a candidate only from two of its own
    frequent itemsets that differ in their last item, so the number of frequent items bounds every
    array's length. MLlib's FP-growth is not used because it recurses over a group's items and
    fails on a group that contains every item.
    """
    itemset_keys = ["prefix", "item"]
    candidates_df = members_df.withColumn("prefix", array_repeat("item", 0))
    levels = []
    while True:
        frequent_df = materialize(
            candidates_df.groupBy(*itemset_keys)
            .count()
            .where(col("count") >= min_support)
        )
        levels.append(frequent_df)
        # A frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if frequent_df.count() < len(levels) + 1:
            break
        # With a materialized table, Spark plans the join by actual size and splits skewed partitions.
        prefix_groups_df = (
            candidates_df.join(frequent_df, itemset_keys, "left_semi")
            .groupBy("group", "prefix")
            .agg(sort_array(collect_list("item")).alias("items"))
        )
        candidates_df = _extend_prefixes(
            materialize(prefix_groups_df.where(array_size("items") > 1))
        )
    return reduce(DataFrame.union, levels).select(
        array_append("prefix", col("item")).alias("items"), col("count").alias("groups")
    )


def _extend_prefixes(prefix_groups_df: DataFrame) -> DataFrame:
    """Append each of the sorted ``items`` to the prefix and pair it with every subsequent item.

    Large groups are first chunked and repartitioned, so no task expands all of a group's pairs.
    """
    chunk_starts = sequence(lit(1), array_size("items"), lit(_ITEMS_PER_CHUNK))
    chunks_df = prefix_groups_df.withColumn("start", explode(chunk_starts))
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(prefix_groups_df), "group", "prefix", "start"
    )
    chunk_items = F.slice("items", col("start"), _ITEMS_PER_CHUNK)
    subsequent_items = F.slice(
        "items", col("start") + col("index") + 1, array_size("items")
    )
    return chunks_df.select("*", posexplode(chunk_items).alias("index", "last")).select(
        "group",
        array_append("prefix", col("last")).alias("prefix"),
        explode(subsequent_items).alias("item"),
    )
