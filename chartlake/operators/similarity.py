"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Two strings within ``k`` edits always share a signature, so only strings with a common signature
are compared. A short string's signatures are its deletion neighborhood: every variant with up to
``k`` characters deleted. That set is too large for a long string, which uses segments instead: if
it is split into ``k + 1`` segments, at least one is unchanged and shifts by at most ``k`` positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from chartlake.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from chartlake.workspace import materialize

_SHORT_TEXT_LENGTH = 48


def similar_pairs(
    df: DataFrame,
    key_column: str,
    block_keys: Sequence[str],
    text_column: str,
    max_edits: int,
) -> DataFrame:
    """Return row pairs with equal ``block_keys`` and ``text_column`` within ``max_edits`` edits.

    The result has ``key_a`` < ``key_b``, the blocking keys and ``distance``. ``key_column`` must be
    unique, and rows with a null key, blocking key or text never match. Strings are deduplicated
    before comparison.
    """
    non_null_df = materialize(
        df.select(
            *block_keys, col(key_column).alias("key"), col(text_column).alias("text")
        ).dropna()
    )
    with_block_size = with_group_aggregates(
        non_null_df, block_keys, "key", size=count("*")
    )
    candidates = materialize(with_block_size.where(col("size") > 1).drop("size"))
    text_pairs = _find_similar_texts(
        candidates.select(*block_keys, "text").distinct(), block_keys, max_edits
    )

    def with_suffix(suffix: str) -> DataFrame:
        return candidates.withColumnsRenamed(
            {"key": f"key_{suffix}", "text": f"text_{suffix}"}
        )

    left_matches = materialize(
        salted_join(with_suffix("a"), text_pairs, [*block_keys, "text_a"], "key_a")
    )
    pairs = salted_join(
        left_matches,
        with_suffix("b"),
        [*block_keys, "text_b"],
        "key_a",
        multiplies=True,
    )
    return pairs.where((col("distance") > 0) | (col("key_a") < col("key_b"))).select(
        least("key_a", "key_b").alias("key_a"),
        greatest("key_a", "key_b").alias("key_b"),
        *block_keys,
        "distance",
    )


def _find_similar_texts(
    texts: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return pairs ``text_a`` <= ``text_b`` of a block's distinct strings within ``max_edits``."""
    signatures = (
        texts.repartition(get_shuffle_partitions(texts), "text")
        .withColumn("signature", explode(_signatures(col("text"), max_edits)))
        .withColumn("signature", xxhash64(*block_keys, "signature"))
    )
    # Prune before the self-join: nearly every signature is unique and yields no candidate pair.
    shared_signatures = materialize(
        signatures.groupBy("signature").count().where(col("count") > 1)
    )
    candidates = materialize(
        signatures.join(shared_signatures, "signature", "left_semi")
    )
    left, right = (
        candidates.withColumnRenamed("text", name) for name in ("text_a", "text_b")
    )
    exact_matches = texts.select(*block_keys, "text", "text", lit(0))
    return (
        salted_join(left, right, [*block_keys, "signature"], "text_a", multiplies=True)
        .where(col("text_a") < col("text_b"))
        .select(*block_keys, "text_a", "text_b")
        .withColumn("distance", levenshtein("text_a", "text_b", max_edits))
        .where(col("distance") >= 0)
        .distinct()
        .union(exact_matches)
    )


def _signatures(text: Column, max_edits: int) -> Column:
    # The two length ranges overlap so that similar strings always share a signature scheme.
    length = F.length(text)
    empty_array = array().cast("array<bigint>")
    deletions = when(
        length <= _SHORT_TEXT_LENGTH + max_edits, _deletion_signatures(text, max_edits)
    )
    segments = when(length > _SHORT_TEXT_LENGTH, _segment_signatures(text, max_edits))
    return array_union(
        deletions.otherwise(empty_array), segments.otherwise(empty_array)
    )


def _deletion_signatures(text: Column, max_edits: int) -> Column:
    def delete_at_most_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(
            positions, lambda position: overlay(variant, lit(""), position, 1)
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = flatten(transform(array_distinct(variants), delete_at_most_one_char))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_signatures(text: Column, max_edits: int) -> Column:
    """Hash the segments that ``text`` may share with a match of equal or shorter length."""

    def transform_range(first: int, last: int, func) -> Column:
        return transform(sequence(lit(first), lit(last)), func)

    def hash_segments(length_diff: Column) -> Column:
        length = F.length(text) - length_diff
        width = floor(length / (max_edits + 1)).cast("int")

        def hash_shifted_substrings(segment_index: Column) -> Column:
            start = segment_index * width + 1
            return transform_range(
                -max_edits,
                max_edits,
                lambda shift: xxhash64(
                    length, segment_index, text.substr(start + shift, width)
                ),
            )

        return flatten(transform_range(0, max_edits, hash_shifted_substrings))

    return flatten(transform_range(0, max_edits, hash_segments))
