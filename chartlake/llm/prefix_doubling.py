"""Suffix and longest common prefix (LCP) arrays over many sequences, using DataFrame operations.

Ranks follow Larsson and Sadakane (2007): a suffix's rank is the number of suffixes known to be
smaller, so it is final once it is unique, and fully ranked sequences skip later iterations. Each
sequence has a unique terminator that sorts before all symbols, so no common prefix extends past
the end of a sequence.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from chartlake.llm.frames import store, with_prefix_sums

_LOWEST = -(2**63)


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the (``sequence``, ``symbols``) rows.

    Sequence ids must be unique, and both ids and symbols must be non-negative.

    Returns ``sequence``, ``offset``, zero-based ``rank``, and ``lcp``: the length of the longest
    common prefix with the previous suffix in rank order.
    """
    return _with_lcp(store(_sort_suffixes(sequences)))


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")


def _lead_or_terminator(column: str, distance: int) -> Column:
    """Return ``column`` from ``distance`` rows ahead, or the sequence's terminator past its end."""
    terminator = col("sequence") + _LOWEST
    return coalesce(lead(column, distance).over(_sequence_window()), terminator)


def _sort_suffixes(sequences: DataFrame) -> DataFrame:
    """Return each suffix with its ``rank`` and a prefix length (``depth``) that makes it unique."""
    suffixes = store(
        sequences.select(
            "sequence", posexplode("symbols").alias("offset", "symbol")
        ).withColumns(
            {
                "rank": lit(0).cast("long"),
                "depth": lit(None).cast("int"),
                "preceding": lag("symbol").over(_sequence_window()),
                "following": _lead_or_terminator("symbol", 1),
            }
        )
    )
    resolved_dfs, depth = [], 2
    while True:
        has_ties = bool_or(col("depth").isNull()).over(Window.partitionBy("sequence"))
        next_columns = {
            "following": _lead_or_terminator("rank", depth),
            "is_open": has_ties,
        }
        suffixes = store(_refine_ranks(suffixes, depth).withColumns(next_columns))
        resolved_dfs.append(suffixes.where(~col("is_open")))
        suffixes = suffixes.where("is_open")
        depth = 2 * depth
        if suffixes.isEmpty():
            return reduce(DataFrame.union, resolved_dfs).drop("following", "is_open")


def _refine_ranks(suffixes: DataFrame, depth: int) -> DataFrame:
    """Break rank ties so that suffixes are ordered by their first ``depth`` symbols.

    Suffixes are counted per sort key, and the new ranks are prefix sums of those counts.
    """
    sort_keys = ["symbol", "following"]
    groups = suffixes.where(col("depth").isNull()).groupBy("rank", *sort_keys).count()
    rank_offsets = with_prefix_sums(groups, ["rank"], sort_keys, smaller=col("count"))
    updates = {
        "rank": col("rank") + zeroifnull("smaller"),
        "depth": coalesce("depth", when(col("count") == 1, depth)),
    }
    joined = suffixes.join(rank_offsets, ["rank", *sort_keys], "left")
    return joined.withColumns(updates).drop("count", "smaller")


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Compute the irreducible LCP values directly, and derive the rest along each sequence.

    If two suffixes adjacent in rank are preceded by the same symbol, their LCP is that of the suffix
    at the previous offset, minus one. The remaining, irreducible values sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    prior = suffixes.select((col("rank") + 1).alias("rank"), struct("*").alias("prior"))
    adjacent_pairs = suffixes.join(prior, "rank").where(
        col("symbol") == col("prior.symbol")
    )
    is_reducible = coalesce(col("preceding") == col("prior.preceding"), lit(False))
    step = explode(sequence(lit(1), least("depth", "prior.depth") - 1)).alias("step")
    steps = adjacent_pairs.where(~is_reducible).select(
        "rank", "sequence", "offset", "prior", step
    )

    def get_position(prefix: str) -> Column:
        offset = col(f"{prefix}offset") + col("step")
        return struct(
            col(f"{prefix}sequence").alias("sequence"), offset.alias("offset")
        )

    symbols = suffixes.select(struct("sequence", "offset"), "symbol")
    irreducible_lcps = (
        steps.select(
            "rank",
            "step",
            get_position("").alias("here"),
            get_position("prior.").alias("there"),
        )
        .join(symbols.toDF("here", "own"), "here", "left")
        .join(symbols.toDF("there", "other"), "there", "left")
        .where(coalesce(col("own") != col("other"), lit(True)))
        .groupBy("rank")
        .agg(F.min("step").alias("measured"))
    )
    match_end = F.max(col("offset") + zeroifnull("measured")).over(_sequence_window())
    return suffixes.join(irreducible_lcps, "rank", "left").select(
        "sequence", "offset", "rank", (match_end - col("offset")).alias("lcp")
    )
