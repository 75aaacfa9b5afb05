"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from chartlake.operators.components import connected_components
from chartlake.operators.sequences import Scan, Sequences
from chartlake.operators.skew import with_group_aggregates
from chartlake.session import session_settings
from chartlake.workspace import expiring_steps, materialize, new_step_path

WORD = r"[^\x20\x09-\x0D]+"
TILE = ("row_slice", "column_slice")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, as tasks use many times that memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Enable shuffle file cleanup after each write, as the output makes those files redundant."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def store_outcome(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate results it stored."""
    path = new_step_path(spark)
    with expiring_steps(spark), shuffle_cleanup(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique id to each row and materialize the result to keep the ids stable."""
    return store(df.withColumn(id_column, monotonically_increasing_id()))


def fingerprint(*columns: Column | str) -> Column:
    """Return a non-null 128-bit hash of ``columns``, for use as a compact key for long values."""
    high, low = (xxhash64(lit(seed), *columns) for seed in (1, 2))
    return struct(high.alias("high"), low.alias("low"))


def unique_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as one struct column, returning the result and that column's name.

    ``join_keys`` maps columns of ``lookup_df`` to expressions over ``df``. The join is null-safe,
    and the struct is null for unmatched rows.
    """
    struct_name = unique_column_name(df)
    conditions = [
        expr.eqNullSafe(col(struct_name)[key]) for key, expr in join_keys.items()
    ]
    return (
        df.join(lookup_df.select(struct("*").alias(struct_name)), conditions, "left"),
        struct_name,
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each value within each group of non-null ``keys``.

    Rows are range-partitioned by (keys, order_by), so a hot key spans many tasks. Each task sums
    its own rows and adds the totals of the preceding partitions.
    """
    scans = {name: _exclusive_sum_scan(value) for name, value in values.items()}
    return Sequences.of(df, keys, order_by).scan(**scans).rows


def _exclusive_sum_scan(value: Column) -> Scan:
    return Scan(
        lambda _: value,
        F.sum,
        lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


def assign_tiles(
    left_df: DataFrame, right_df: DataFrame, hash_column: str
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides of a group over a grid so each left-right pair shares exactly one tile.

    Both inputs must give their group's grid dimensions in ``row_slices`` and ``column_slices``,
    which are replaced by the ``TILE`` columns.
    """

    def assign_slices(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        df = df.withColumn(hash_axis, pmod(xxhash64(hash_column), col(f"{hash_axis}s")))
        all_slices = sequence(
            lit(0).cast("long"), col(f"{replica_axis}s").cast("long") - 1
        )
        return df.withColumn(replica_axis, explode(all_slices)).drop(
            f"{hash_axis}s", f"{replica_axis}s"
        )

    return assign_slices(left_df, *TILE), assign_slices(right_df, *reversed(TILE))


def component_minimums(
    links_df: DataFrame, nodes_df: DataFrame, value: Column
) -> DataFrame:
    """Return each linked ``node`` with the ``minimum`` of ``value`` over its connected component.

    ``links_df`` has the columns ``node`` and ``root``; ``value`` is an expression over ``nodes_df``.
    """
    components_df = connected_components(links_df, "node", "root")
    members_df = components_df.unionByName(
        components_df.select(col("root").alias("node"), "root").distinct()
    )
    values_df = store(
        members_df.join(nodes_df.select("node", value.alias("value")), "node")
    )
    minimums_df = with_group_aggregates(
        values_df, ["root"], "node", minimum=F.min("value")
    )
    return minimums_df.select("node", "minimum")
