"""Weighted mixing of data sources, using only DataFrame operations.

Each source has a word budget. It is repeated for as many full epochs as fit, followed by a partial
epoch in hash order that stops exactly at the budget. The cutoff is found with prefix sums over
range-sorted document sizes, so no source has to fit in a single task and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    zeroifnull,
)

from chartlake.llm.frames import WORD, fingerprint, join_lookup, store, with_prefix_sums

_AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (``source``, ``weight``), assigned round-robin in code point order with nulls last."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    indexed = with_prefix_sums(sources, [], ["unnamed", "source"], place=lit(1))
    weight_index = (col("place") % len(weights)).cast("int")
    return indexed.select(
        "source", lit(list(map(float, weights)))[weight_index].alias("weight")
    )


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan that determines how many words each document contributes to a mix.

    A null source is treated as a regular source. Null or blank texts have no words and are never
    sampled. Rows with the same id, source and text are sampled identically: if the cutoff falls on
    them, the remaining words are split evenly, rounded down. Otherwise each source contributes
    exactly its target, rounded to whole words. The result depends on the rows and the seed, not on
    row order.
    """

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> SourceMix:
        """Plan a mix of ``share`` times the corpus word count, given one ``weights`` row per source.

        Each target is capped at ``max_epochs`` times the source's size, and the excess is
        redistributed by weight. Sources without a positive weight contribute nothing.
        """
        sizes = store(
            docs.select(
                "doc_id",
                "source",
                _sampling_key(seed).alias("key"),
                _size().alias("size"),
            )
        )
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        weighted, lookup_col = join_lookup(totals, weights, source=col("source"))
        weight = greatest(col(lookup_col)["weight"].cast("double"), lit(0.0))
        sources = store(
            weighted.select("source", "source_size", weight.alias("weight"))
        )
        budgets = _allocate_budgets(sources, share, max_epochs)
        return cls(docs, sizes, store(_with_epoch_cutoffs(budgets, sizes)), seed)

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        joined, cutoff_col = join_lookup(self.sizes, self.cuts, source=col("source"))
        cutoff = col(cutoff_col)
        key = col("key")
        size = col("size")
        last_epoch_words = when(key < cutoff["key"], size).when(
            key == cutoff["key"], cutoff["words"]
        )
        return joined.select(
            "doc_id",
            "size",
            cutoff["source_size"].alias("source_size"),
            cutoff["target"].alias("target"),
            (cutoff["epochs"] * size + zeroifnull(last_epoch_words)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, truncating the one at each source's cutoff.

        All columns are preserved, and a zero-based ``epoch`` column is added or overwritten.
        """
        non_blank_docs = self.docs.where(col("text").rlike(WORD))
        joined, cutoff_col = join_lookup(
            non_blank_docs, self.cuts, source=col("source")
        )
        cutoff = col(cutoff_col)
        key = _sampling_key(self.seed)
        at_cutoff = (key == cutoff["key"]) & (cutoff["words"] > 0)
        n_epochs = cutoff["epochs"] + zeroifnull(
            ((key < cutoff["key"]) | at_cutoff).cast("long")
        )
        epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))

        is_truncated = (
            (col("epoch") == cutoff["epochs"]) & at_cutoff & (cutoff["words"] < _size())
        )
        first_words = F.slice(
            split("text", _AFTER_WORD), 1, cutoff["words"].cast("int")
        )
        text = when(is_truncated, array_join(first_words, "")).otherwise(col("text"))
        return (
            joined.withColumn("epoch", explode(epochs))
            .withColumn("text", text)
            .drop(cutoff_col)
        )


def _sampling_key(seed: int) -> Column:
    return fingerprint(lit(seed), "doc_id", "text")


def _size() -> Column:
    return zeroifnull(regexp_count("text", lit(WORD))).cast("long")


def _allocate_budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count, split into full ``epochs`` and a ``remainder``.

    Uses water-filling: sources reach their caps in order of cap / weight. For each source, assuming
    all earlier ones are capped gives a candidate level of words per unit weight for the rest. The
    actual level is the maximum of these candidates.
    """
    totals = sources.agg(zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight")))
    total_words, total_weight = totals.first()
    cap = col("source_size") * max_epochs
    ranked = with_prefix_sums(
        sources.where(col("weight") > 0).withColumn("full_at", cap / col("weight")),
        [],
        ["full_at", "source"],
        capped_words=cap,
        capped_weight=col("weight"),
    )
    uncapped_weight = greatest(total_weight - col("capped_weight"), "weight")
    level = ranked.agg(
        F.max((share * total_words - col("capped_words")) / uncapped_weight)
    ).first()[0]

    target = least(cap, (level or 0.0) * col("weight"))
    budget = F.round(target).cast("long")
    size = greatest("source_size", lit(1))
    epochs = call_function("div", budget, size)
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": budget % size}
    )


def _with_epoch_cutoffs(budgets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the cutoff ``key`` of each source's last epoch, and the ``words`` to keep at that key."""
    key_counts = sizes.groupBy(struct("source").alias("origin"), "key", "size").count()
    word_count = col("size") * col("count")
    cumulative = with_prefix_sums(key_counts, ["origin"], ["key"], before=word_count)
    with_budgets, budget_col = join_lookup(
        cumulative, budgets, source=col("origin.source")
    )
    remaining = col(budget_col)["remainder"] - col("before")
    cutoffs = with_budgets.where((remaining > 0) & (remaining <= word_count)).select(
        "origin.source",
        "key",
        call_function("div", remaining, col("count")).alias("words"),
    )
    joined, cutoff_col = join_lookup(budgets, cutoffs, source=col("source"))
    return joined.select(
        "source",
        "source_size",
        "target",
        "epochs",
        f"{cutoff_col}.key",
        f"{cutoff_col}.words",
    )
