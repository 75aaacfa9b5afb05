"""Apply column masks for a fixed role, a per-row role, or dynamically for the session's role.

Masks replace columns in place, so downstream filters, joins and aggregations see only the values
the role may access. The schema is the same for every role: masked strings become the policy's
replacement, and masked values of any other type become null.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from chartlake.functions.variants import as_text
from chartlake.masking.policies import PUBLIC_ROLE, MaskingPolicy, Masks
from chartlake.operators.flatten import unpivot_columns
from chartlake.workspace import materialize_to_path

ROLE_VARIABLE = "system.session.reader_role"


def mask_for_role(df: DataFrame, masks: Masks, role: str) -> DataFrame:
    """Mask ``df`` for ``role``. Masks for columns not in ``df`` are ignored."""
    return df.selectExpr(*_build_masked_projection(df, masks, _sql_literal(role)))


def mask_by_row(df: DataFrame, masks: Masks, role_column: str) -> DataFrame:
    """Mask each row of ``df`` for the role in its ``role_column``."""
    return df.selectExpr(
        *_build_masked_projection(df, masks, _quote_identifier(role_column))
    )


def publish_masked_view(df: DataFrame, masks: Masks, name: str) -> None:
    """Materialize ``df`` to the shared directory and publish it with ``publish_masked_files``."""
    publish_masked_files(df.sparkSession, materialize_to_path(df), masks, name)


def publish_masked_files(
    spark: SparkSession, path: str, masks: Masks, name: str
) -> None:
    """Create a temp view masked for the role set by ``use_role``, and reset the role to PUBLIC.

    The view reads the Parquet files at ``path`` directly, so the catalog exposes no unmasked view.
    """
    source = f"parquet.{_quote_identifier(path)}"
    use_role(spark, PUBLIC_ROLE)
    # A SQL view resolves the role variable on every read; a DataFrame would capture its value once.
    columns = ", ".join(
        _build_masked_projection(spark.read.parquet(path), masks, ROLE_VARIABLE)
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS SELECT {columns} FROM {source}"
    )


def describe_masks(df: DataFrame, masks: Masks) -> DataFrame:
    """Report the type, policy (if any) and non-null count of each column in the unmasked ``df``."""
    masks_by_column = _normalize_mask_keys(masks)

    def describe_column(name: str, data_type: str) -> Column:
        policy = masks_by_column.get(name.upper())
        roles = lit(policy and list(policy.allowed_roles)).cast("array<string>")
        return struct(
            lit(data_type).alias("data_type"),
            lit(policy and policy.name).cast("string").alias("policy_name"),
            roles.alias("allowed_roles"),
            lit(policy and policy.replacement).cast("string").alias("replacement"),
            col(name).alias("filled_rows"),
        )

    counts = df.agg(count("*").alias("_rows"), *(count(c).alias(c) for c in df.columns))
    columns = {name: describe_column(name, data_type) for name, data_type in df.dtypes}
    unpivoted = counts.where(col("_rows") > 0).select(
        unpivot_columns(columns, "column_name", "about")
    )
    return unpivoted.select("column_name", "about.*")


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per column and ``value`` (cast to string), including nulls."""
    dtypes = dict(df.dtypes)

    def to_string(name: str) -> Column:
        is_double = dtypes[name] == "double"
        return (
            as_text(col(name).cast("variant"))
            if is_double
            else col(name).cast("string")
        )

    unpivoted = df.select(
        unpivot_columns(
            {name: to_string(name) for name in columns}, "column_name", "value"
        )
    )
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def use_role(spark: SparkSession, role: str) -> None:
    """Set the session's active role for subsequent reads of masked views."""
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING DEFAULT {_sql_literal(role)}"
    )


def read_as(spark: SparkSession, view: str, role: str) -> DataFrame:
    """Read a masked view as ``role``, then reset the session's role to PUBLIC."""
    use_role(spark, role)
    try:
        return spark.table(view)
    finally:
        use_role(spark, PUBLIC_ROLE)


def read_as_roles(spark: SparkSession, view: str, roles: Sequence[str]) -> DataFrame:
    """Read a masked view as each role and union the results, adding a ``role_name`` column."""
    role_dfs = (
        read_as(spark, view, role).select(lit(role).alias("role_name"), "*")
        for role in roles
    )
    return reduce(DataFrame.unionByName, role_dfs)


def _normalize_mask_keys(masks: Masks) -> Masks:
    return {column.upper(): policy for column, policy in masks.items()}


def _build_masked_projection(df: DataFrame, masks: Masks, role_sql: str) -> list[str]:
    masks_by_column = _normalize_mask_keys(masks)
    return [
        _build_mask_sql(
            _quote_identifier(name),
            data_type,
            masks_by_column.get(name.upper()),
            role_sql,
        )
        for name, data_type in df.dtypes
    ]


def _build_mask_sql(
    column: str, data_type: str, policy: MaskingPolicy | None, role_sql: str
) -> str:
    """Build a type-preserving SQL mask expression. Only string columns use the replacement."""
    if policy is None:
        return column
    allowed_roles = ", ".join(map(_sql_literal, policy.allowed_roles))
    is_allowed = f"{role_sql} IN ({allowed_roles})" if allowed_roles else "false"
    masked_value = _sql_literal(policy.replacement) if data_type == "string" else "NULL"
    return f"if({is_allowed}, {column}, {masked_value}) AS {column}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(text: str | None) -> str:
    """Render ``text`` as a SQL string literal.

    Policies come from data, so text with special characters is hex-encoded to prevent injection.
    """
    if text is None:
        return "CAST(NULL AS STRING)"
    if re.search(r"['\\$]", text):
        return f"CAST(X'{text.encode().hex()}' AS STRING)"
    return f"'{text}'"
