"""Flatten nested values into rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode_outer,
    struct,
    try_variant_get,
    zeroifnull,
)

from chartlake.functions.json_text import parse_wrapped


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing predicate pushdown from duplicating its expression.

    Spark pushes a filter below a projection by copying the projected expression into it, which
    would parse a document several times. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(output_col, F.explode(array(expr)))


def explode_array(
    df: DataFrame, array_col: str, pos_col: str, value_col: str, outer: bool = False
) -> DataFrame:
    """Explode an array into one row per element; ``outer`` keeps rows with null or empty arrays."""
    # An inner explode makes Spark infer a size filter, which computes the array a second time.
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias(pos_col, value_col)
    ).drop(array_col)
    return exploded_df if outer else exploded_df.where(col(pos_col).isNotNull())


def explode_structs(
    df: DataFrame, array_col: str, pos_col: str, outer: bool = False
) -> DataFrame:
    """Apply ``explode_array`` to an array of structs and expand the struct fields into columns."""
    exploded_df = explode_array(df, array_col, pos_col, "_element", outer)
    return exploded_df.select("*", "_element.*").drop("_element")


def flatten(
    df: DataFrame, variant_col: str, path: str = "$", outer: bool = False
) -> DataFrame:
    """Explode the variant array or object at ``path``, adding ``pos``, ``key`` and ``value``.

    ``key`` is null for arrays. Scalars, nulls and empty containers yield no rows unless ``outer``.
    """
    tvf = df.sparkSession.tvf
    explode = tvf.variant_explode_outer if outer else tvf.variant_explode
    container = col(variant_col).outer()
    if path != "$":
        container = try_variant_get(container, path, "variant")
    return df.lateralJoin(explode(container))


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, stop_if_too_complex: bool = False
) -> DataFrame:
    """Strictly parse ``json_col`` into a new variant column, which is null for invalid JSON.

    Equivalent to ``parse_strict`` but faster for whole documents: a path lookup rebuilds the
    value it returns, while an explode passes it through unchanged.
    """
    wrapped_df = evaluate_once(
        df, "_sealed", parse_wrapped(col(json_col), stop_if_too_complex)
    )
    unwrapped_df = flatten(wrapped_df, "_sealed", outer=True).where(
        zeroifnull("pos") == 0
    )
    return unwrapped_df.select(*df.columns, col("value").alias(output_col))


def unpivot_columns(
    columns: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Return a generator that emits one (``label_col``, ``value_col``) row per named column."""
    pairs = [
        struct(lit(name).alias(label_col), expr.alias(value_col))
        for name, expr in columns.items()
    ]
    return inline(array(*pairs))
