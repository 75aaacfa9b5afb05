"""Test generic operators against brute-force results on skewed, multi-partition inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    last,
    lead,
    lit,
    nullif,
    parse_json,
    spark_partition_id,
)

from chartlake.operators.components import connected_components
from chartlake.operators.flatten import flatten
from chartlake.operators.itemsets import frequent_pairs, frequent_itemsets
from chartlake.operators.sequences import (
    Sequences,
    next_value,
    previous_value,
    row_number,
)
from chartlake.operators.similarity import similar_pairs
from chartlake.operators.skew import hot_key_join, salted_join, with_group_aggregates
from chartlake.workspace import materialize
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(like_a_cluster):
    """Return a DataFrame with about half its rows on key 0 and a mostly null value column."""
    return like_a_cluster.range(3000, numPartitions=4).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 97) AS key",
        "if(id % 5 = 0 AND id < 900, id, NULL) AS value",
    )


def create_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_flatten_explodes_arrays_and_objects(spark):
    json_strings = ['{"a": [5, 6]}', '{"a": {"k": 7}}', '{"a": []}', '{"a": 1}', None]
    df = spark.createDataFrame(enumerate(json_strings), "id int, x string")
    df = df.withColumn("x", parse_json("x"))
    columns = ["id", "pos", "key", col("value").cast("int")]
    expected_inner = [(0, 0, None, 5), (0, 1, None, 6), (1, 0, "k", 7)]
    assert_same_rows(flatten(df, "x", "$.a").select(columns), expected_inner)
    assert_same_rows(
        flatten(df, "x", "$.a", outer=True).select(columns),
        expected_inner + [(row_id, None, None, None) for row_id in (2, 3, 4)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    left_df = skewed.withColumn("key", nullif("key", lit(5)))
    right_df = spark.range(80).selectExpr("nullif(id % 60, 7) AS key", "id AS other_id")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], "id", how),
        left_df.join(right_df, "key", how),
    )


def test_hot_key_join_matches_regular_join_and_reduces_skew(spark, skewed):
    left_df = skewed.withColumn("key", nullif("key", lit(5)))
    right_df = spark.range(80).selectExpr("nullif(id % 60, 7) AS key", "id AS other_id")
    joined_df = hot_key_join(left_df, right_df, "key", "id")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.35
        < 0.5
        < get_max_partition_fraction(left_df.join(right_df, "key"))
    )


def test_salting_reduces_partition_skew(spark, skewed):
    keys_df = spark.range(97).toDF("key")
    assert get_max_partition_fraction(skewed.join(keys_df, "key")) > 0.5
    assert get_max_partition_fraction(salted_join(skewed, keys_df, ["key"], "id")) < 0.3
    assert (
        get_max_partition_fraction(
            with_group_aggregates(skewed, ["key"], "id", size=F.count("*"))
        )
        < 0.3
    )


def test_group_aggregates_match_window_aggregates(skewed):
    assert_same_rows(
        with_group_aggregates(skewed, ["key"], "id", top=F.max("value")).select(
            "id", "top"
        ),
        skewed.select("id", F.max("value").over(Window.partitionBy("key"))),
    )


def test_scans_match_window_functions_across_chunks(skewed):
    sequences = Sequences.of(skewed, ["key"], ["id"])
    assert sequences.chunked.where("key = 0").select("_chunk").distinct().count() >= 3

    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    predicate = (col("id") < 1000) | (col("id") > 2500)
    scanned = sequences.where(predicate).scan(
        before=previous_value(value), after=next_value(col("id")), number=row_number()
    )
    assert_same_rows(
        scanned.rows,
        skewed.where(predicate).select(
            "*",
            last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lead("id").over(window),
            F.row_number().over(window),
        ),
    )


def test_connected_components_of_chains_stars_and_cycles(like_a_cluster):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:390]
    cycle = nodes[390:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), edges[0], (2000, 2000), (2001, None)]
    assert_same_rows(
        connected_components(
            create_materialized_df(like_a_cluster, edges, "a int, b int"), "a", "b"
        ),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


@pytest.fixture
def baskets() -> dict[int, set[str]]:
    rng = random.Random(2)
    items = [f"i{number}" for number in range(30)]
    sizes = [30, 25, 20, 12] + [rng.randrange(1, 6) for _ in range(60)]
    return {group: set(rng.sample(items, size)) for group, size in enumerate(sizes)}


def create_group_items_df(spark, baskets):
    rows = [(group, item) for group, items in baskets.items() for item in items]
    return create_materialized_df(spark, rows, "group int, item string")


@pytest.mark.parametrize("min_groups", [1, 3])
def test_frequent_pairs_are_exact_for_large_groups(like_a_cluster, baskets, min_groups):
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        frequent_pairs(
            create_group_items_df(like_a_cluster, baskets), min_groups, block_size=4
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_groups
        ],
    )


def test_frequent_itemsets_of_any_size(like_a_cluster, baskets):
    expected, current_itemsets = {}, [()]
    while current_itemsets:
        support_counts = Counter(
            (*prefix, item)
            for prefix in current_itemsets
            for items in baskets.values()
            if items.issuperset(prefix)
            for item in items
            if not prefix or item > prefix[-1]
        )
        current_itemsets = {
            itemset: count for itemset, count in support_counts.items() if count >= 4
        }
        expected.update(current_itemsets)
    assert max(map(len, expected)) > 3
    assert_same_rows(
        frequent_itemsets(create_group_items_df(like_a_cluster, baskets), 4),
        expected.items(),
    )


def test_frequent_itemsets_with_group_containing_all_items(like_a_cluster):
    items = [f"i{number}" for number in range(1500)]
    baskets = {group: {item} for group, item in enumerate(items * 2)} | {-1: set(items)}
    assert_same_rows(
        frequent_itemsets(create_group_items_df(like_a_cluster, baskets), 3),
        [([item], 3) for item in items],
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_similar_pairs_match_brute_force_across_string_lengths(
    like_a_cluster, max_edits
):
    rng, alphabet = random.Random(3), "abéжネ𝐙"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 5, 8, 25, 46, 47, 48, 49, 50, 51, 52, 53, 90]
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    texts = [
        apply_random_edits(base_text) for base_text in base_texts for _ in range(10)
    ]
    rows = [(row_id, int(row_id % 7 == 0), text) for row_id, text in enumerate(texts)]
    expected = [
        (left_id, right_id, left_block, distance)
        for (left_id, left_block, left_text), (
            right_id,
            right_block,
            right_text,
        ) in combinations(rows, 2)
        if left_block == right_block
        and abs(len(left_text) - len(right_text)) <= max_edits
        if (distance := edit_distance(left_text, right_text)) <= max_edits
    ]
    rows_with_nulls = [(-1, None, "a"), (-2, None, "a"), (-3, 0, None)]
    df = create_materialized_df(
        like_a_cluster, rows + rows_with_nulls, "id int, day int, name string"
    )
    assert_same_rows(similar_pairs(df, "id", ["day"], "name", max_edits), expected)
