"""Ordered window functions for keys that are too large for one task.

A standard window sends all rows of a key to one task. Here the rows are range-partitioned on
(key, order) into chunks of about equal size, so a hot key spans many chunks regardless of its
distribution over time. Windows run within a chunk, and one partial aggregate per key and chunk
carries the result across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from chartlake.workspace import materialize

_CHUNK = "_chunk"


@dataclass(frozen=True)
class Scan:
    """An associative aggregate over the rows of a key that precede or follow the current row."""

    item: Callable[[Column], Column]
    aggregate: Callable[[Column], Column]
    finish: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def _with_position(value: Column) -> Callable[[Column], Column]:
    return lambda position: when(
        value.isNotNull(), struct(position.alias("place"), value.alias("value"))
    )


def previous_value(value: Column) -> Scan:
    """Build a scan for the nearest non-null ``value`` in the preceding rows."""
    return Scan(
        _with_position(value),
        F.max,
        lambda local, carry: coalesce(local, carry)["value"],
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the nearest non-null ``value`` in the following rows."""
    return replace(previous_value(value), aggregate=F.min, looks_ahead=True)


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each key."""
    return Scan(
        lambda _: lit(1),
        F.sum,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry) + 1,
    )


@dataclass(frozen=True)
class Sequences:
    """Range-partitioned rows with non-null ``keys`` and an ``order`` that is unique within a key."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Range-partition ``df`` and materialize it so later steps see the same chunk boundaries."""
        chunked = df.repartitionByRange(*keys, *order).withColumn(
            _CHUNK, spark_partition_id()
        )
        return cls(materialize(chunked), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the chunk column."""
        return self.chunked.drop(_CHUNK)

    def where(self, condition: Column) -> Sequences:
        """Filter by ``condition``; later scans see only the matching rows."""
        return replace(self, chunked=self.chunked.where(condition))

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per scan."""
        chunk_keys = [*self.keys, _CHUNK]
        partial_aggs, carry_columns, results = [], [], {}
        for name, scan in scans.items():
            agg_expr = scan.aggregate(scan.item(struct(*self.order)))
            carry_name = f"_{name}"
            partial_aggs.append(agg_expr.alias(carry_name))
            carry_window = _exclusive_window(self.keys, [_CHUNK], scan.looks_ahead)
            carry_columns.append(
                scan.aggregate(col(carry_name)).over(carry_window).alias(carry_name)
            )
            local_agg = agg_expr.over(
                _exclusive_window(chunk_keys, self.order, scan.looks_ahead)
            )
            results[name] = scan.finish(local_agg, col(carry_name))

        spans_chunks = count("*").over(Window.partitionBy(*self.keys)) > 1
        carry_df = (
            self.chunked.groupBy(*chunk_keys)
            .agg(*partial_aggs)
            .select(*chunk_keys, *carry_columns, spans_chunks.alias("_is_cut"))
            .where("_is_cut")
        )
        # Safe to broadcast: a chunk boundary splits at most one key, so there are at most two
        # carry rows per shuffle partition.
        scanned = self.chunked.join(
            broadcast(carry_df), chunk_keys, "left"
        ).withColumns(results)
        return replace(self, chunked=scanned.select(*self.chunked.columns, *scans))


def _exclusive_window(
    keys: Sequence[str], order: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    direction = desc if looks_ahead else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
