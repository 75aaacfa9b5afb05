"""Derive the effective masking policies and bindings by replaying their statement logs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    upper,
    when,
)

from chartlake.masking.policies import MaskingPolicy, Masks, PolicyRegistry
from chartlake.operators.choose import last_per_key
from chartlake.sources.tables import Table


def get_effective_policies(statements: DataFrame) -> DataFrame:
    """Return one row per uppercased policy name.

    Uses the latest ``replace`` statement, or the earliest statement if there is no ``replace``.
    """
    sort_key = struct("issued_at", "policy_statement_id")
    roles = array_sort(array_distinct(array_compact("allowed_roles")))
    policy = struct(
        "policy_statement_id",
        coalesce(roles, array().cast("array<string>")).alias("allowed_roles"),
        "replacement",
    )
    latest_replace = max_by(policy, when(col("create_mode") == "replace", sort_key))
    return (
        statements.groupBy(upper("policy_name").alias("policy_name"))
        .agg(coalesce(latest_replace, min_by(policy, sort_key)).alias("policy"))
        .select("policy_name", "policy.*")
    )


def get_effective_bindings(
    bindings: DataFrame, normalize_case: Callable[[str], Column] = upper
) -> DataFrame:
    """Return the latest binding per view and column, excluding those with a null policy.

    Policy names are uppercased, and ``normalize_case`` is applied to view and column names.
    """
    keys = ["view_name", "column_name"]
    normalized = bindings.withColumns({name: normalize_case(name) for name in keys})
    latest_bindings = last_per_key(normalized, keys, struct("bound_at", "binding_id"))
    active_bindings = latest_bindings.where(col("policy_name").isNotNull())
    return active_bindings.select(*keys, upper("policy_name").alias("policy_name"))


def describe_views(
    view_schemas: Mapping[str, Sequence[tuple[str, str]]],
    statements: DataFrame,
    bindings: DataFrame,
) -> DataFrame:
    """Report the masking policy and status of every view column, plus any unmatched bindings.

    ``view_schemas`` maps each view to its (column name, type) pairs. A column's status is CLEAR,
    MASKED or UNKNOWN_POLICY. A binding to a nonexistent view or column is reported as STRAY: it
    protects nothing and often indicates a typo.
    """
    columns = [
        {
            "view_name": view,
            "column_name": name,
            "column_pos": position,
            "data_type": data_type,
        }
        for view, dtypes in view_schemas.items()
        for position, (name, data_type) in enumerate(dtypes)
    ]
    join_keys = ["view_name", "column_name"]
    status = (
        when(isnull("column_pos"), "STRAY")
        .when(isnull("policy_name"), "CLEAR")
        .when(isnull("policy_statement_id"), "UNKNOWN_POLICY")
        .otherwise("MASKED")
    )
    return (
        bindings.sparkSession.createDataFrame(pa.Table.from_pylist(columns))
        .withColumns({name: lower(name) for name in join_keys})
        .join(get_effective_bindings(bindings, lower), join_keys, "full")
        .join(get_effective_policies(statements), "policy_name", "left")
        .select(
            *join_keys,
            col("column_pos").cast("int"),
            "data_type",
            status.alias("status"),
            "policy_name",
            "allowed_roles",
            "replacement",
        )
    )


def with_binding_counts(policies: DataFrame, bindings: DataFrame) -> DataFrame:
    """Add the number of currently bound columns to each effective policy."""
    counts = bindings.groupBy("policy_name").agg(count("*").alias("bound_columns"))
    return policies.join(counts, "policy_name", "left").fillna(0, ["bound_columns"])


def resolve_view_masks(
    policies: DataFrame, bindings: DataFrame, view: str, columns: Sequence[str]
) -> Masks:
    """Return the effective masks for a view's ``columns``.

    An unknown policy masks the column to null for every role.
    """
    view_bindings = bindings.where(
        (col("view_name") == view.upper())
        & col("column_name").isin([column.upper() for column in columns])
    )
    # Safe to collect: there is at most one row per view column.
    return {
        row.column_name: MaskingPolicy(
            row.policy_name, tuple(row.allowed_roles or ()), row.replacement
        )
        for row in view_bindings.join(policies, "policy_name", "left").collect()
    }


def load_view_masks(
    spark: SparkSession, registry_path: str, view: str, columns: Sequence[str]
) -> Masks:
    """Call ``resolve_view_masks`` with the policies and bindings stored at ``registry_path``."""
    tables = (
        Table(spark, f"{registry_path}/{name}").read()
        for name in ("policies", "bindings")
    )
    return resolve_view_masks(*tables, view, columns)


def merge_policies(policies: DataFrame, table: Table) -> None:
    """Upsert ``policies`` into ``table`` by policy name."""
    if table.exists():
        unchanged = table.read().join(policies, "policy_name", "left_anti")
        policies = policies.unionByName(unchanged.where(isnotnull("policy_name")))
    table.replace(policies)


def load_registry(table: Table) -> PolicyRegistry:
    """Load the policies in ``table``, or return an empty registry if it does not exist.

    The table is maintained manually and is small enough to collect to the driver.
    """
    rows = table.read().collect() if table.exists() else []
    return PolicyRegistry(
        MaskingPolicy(row.policy_name, tuple(row.allowed_roles), row.replacement)
        for row in rows
    )


def store_registry(registry: PolicyRegistry, table: Table) -> None:
    """Upsert new and changed policies from ``registry`` into ``table``."""
    existing = set(load_registry(table))
    changed = [p for p in registry if replace(p, name=p.name.upper()) not in existing]
    rows = [
        struct(
            lit(policy.name.upper()).alias("policy_name"),
            lit(None).cast("bigint").alias("policy_statement_id"),
            lit(list(policy.allowed_roles))
            .cast("array<string>")
            .alias("allowed_roles"),
            lit(policy.replacement).cast("string").alias("replacement"),
            lit(None).cast("bigint").alias("bound_columns"),
        )
        for policy in changed
    ]
    if rows:
        merge_policies(table.spark.tvf.inline(array(*rows)), table)
