"""Joins that keep partitions balanced when the join key is skewed.

Rows are salted on a column that varies within a key, and the other side is replicated only to the
salts that its key actually uses. A typical key is replicated once or twice and a hot key to every
partition; only ``hot_key_join`` detects hot keys first. Salts are hashes of the data, so they are
deterministic across task retries. ``rows`` is read more than once: pass a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chartlake.workspace import materialize

_SALT = "_salt"
_SALTS_PER_PARTITION = 8


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    num_salts = get_shuffle_partitions(rows) * _SALTS_PER_PARTITION
    return rows.withColumn(_SALT, pmod(xxhash64(salt_by), num_salts))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    multiplies: bool = False,
) -> DataFrame:
    """Run a salted ``rows.join(other, keys, how)`` for an inner, left, left_semi or left_anti join.

    Spark plans the join from the size of the stored input. Set ``multiplies`` if the join can fan
    out far beyond that, to prevent partition coalescing and rule out a broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    salted = _add_salt(rows, salt_by)
    salts_in_use = salted.select(*keys, _SALT).distinct()
    if multiplies:
        salted = salted.repartition(get_shuffle_partitions(rows), *keys, _SALT).hint(
            "merge"
        )
        other = other.hint("merge")
    return salted.join(other.join(salts_in_use, list(keys)), [*keys, _SALT], how).drop(
        _SALT
    )


def hot_key_join(
    rows: DataFrame, other: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run ``rows.join(other, key)``, counting rows per key first and salting only the hot keys.

    A key is hot if it has more rows than the average partition. There are fewer hot keys than
    partitions, which bounds the broadcast size. Prefer this to ``salted_join`` when ``other`` is
    wide, since rows of non-hot keys are shuffled once and not replicated.
    """
    num_partitions = get_shuffle_partitions(rows)
    row_count = rows.count()
    skew_ratio = col("count") * num_partitions / max(row_count, 1)
    salts_per_key = ceil(skew_ratio * _SALTS_PER_PARTITION).alias(_SALT)
    hot_keys = broadcast(
        materialize(
            rows.groupBy(key).count().where(skew_ratio > 1).select(key, salts_per_key)
        )
    )

    num_salts = coalesce(_SALT, lit(1))
    row_salt = pmod(xxhash64(salt_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = rows.join(hot_keys, key, "left").withColumn(_SALT, row_salt)
    replicated = other.join(hot_keys, key, "left").withColumn(_SALT, all_salts)
    return salted.join(replicated, [key, _SALT]).drop(_SALT)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Rows with a null key belong to no group and are dropped.
    """
    salted = _add_salt(rows, salt_by)
    groups = salted.groupBy(*keys).agg(
        collect_set(_SALT).alias(_SALT),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return salted.join(groups.withColumn(_SALT, explode(_SALT)), [*keys, _SALT]).drop(
        _SALT
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large stored table to ``keys``, which is usually small.

    The keys are materialized first so that Spark knows their actual size. If they are small enough
    to broadcast, the table is not shuffled; otherwise Spark splits skewed partitions automatically.
    """
    return rows.join(materialize(keys), keys.columns, "left_semi")
