"""Select rows and values by sort order, using partial aggregation before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _select_one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _select_one_per_key(df, keys, order_by, max_by)


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, agg_func: Callable
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), order_by).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by smallest value."""
    sort_key = struct(-col(count_col), value_col)
    return min_by(value_col, when(col(value_col).isNotNull(), sort_key))


def preview(df: DataFrame, unique_key: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of a materialized table by ascending non-null key.

    The keys are collected first, so wide columns are read only from the matching row groups.
    """
    key_rows = df.select(unique_key).dropna().orderBy(unique_key).take(num_rows)
    selected_df = df.where(col(unique_key).isin([key for (key,) in key_rows]))
    return selected_df.orderBy(unique_key).limit(num_rows)
