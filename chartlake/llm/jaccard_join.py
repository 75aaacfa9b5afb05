"""An exact Jaccard self-join on word shingles that groups documents into connected components.

1. Deduplicate identical texts into a single node.
2. Count the segments of all sets (see ``partition_signatures``). A set that can allocate all its
   credits to segments unique to it has no match. This prunes most sets.
3. Index the remaining sets by their segments and one-deletion neighbourhoods, allocating each
   set's credits to the shortest inverted lists.
4. Choose the most typical set in each list as its leader, and verify each set against its most
   frequent leader. This connects a large group of near-duplicates at linear cost.
5. Verify every other pair of a probe and a member of its list, unless already connected. Oversized
   lists, such as many near-duplicates just below the threshold, are first split by rare shingles.

No link that could change a component is skipped, and every link is verified on the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from chartlake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from chartlake.llm.census import Blocks, SharedKeys
from chartlake.llm.frames import (
    WORD,
    component_minimums,
    fingerprint,
    store,
    materialize_with_row_ids,
    unique_column_name,
)
from chartlake.llm.inverted_lists import (
    select_leader_pairs,
    find_unconnected_pairs,
    find_unresolved_entries,
    with_list_leaders,
)
from chartlake.llm.partition_signatures import WHOLE, Bands, Partitions
from chartlake.llm.shingles import Shingles
from chartlake.operators.components import connected_components
from chartlake.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    with_group_aggregates,
)

_ENTRY_SCHEMA = (
    "key long, node long, size long, reach long, is_listed boolean, is_probe boolean"
)
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class JaccardJoin:
    """Near-duplicate documents grouped by Jaccard similarity.

    Each document is represented by its set of ``shingle_size``-word shingles, with A-Z lower-cased;
    a shorter text is one shingle. A null text or one without words has an empty set and is never
    linked, even to its duplicates. Duplicate rows, and rows that share an id, count as separate
    documents. A row with a null id is linked normally but never supplies the component id. Only
    ``doc_id`` and ``text`` are read.
    """

    docs: DataFrame
    nodes: DataFrame
    verified: DataFrame

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        shingle_size: int = 5,
        threshold_pct: int = 80,
        block_bytes: int = 2 << 20,
        crowded_length: int = 16,
    ) -> JaccardJoin:
        """Link documents where 100 * intersection >= ``threshold_pct`` * union.

        Each task holds ``block_bytes`` of text, or one longer document, and inverted lists with
        more than ``crowded_length`` entries are split. Neither setting affects the result.
        """
        if shingle_size < 1:
            raise ValueError("a shingle needs at least one word")
        config = _Search(shingle_size, Bands(threshold_pct), block_bytes)
        texts_df = materialize_with_row_ids(
            docs_df.groupBy(col("text").cast("string"))
            .agg(F.min("doc_id").alias("first_id"))
            .withColumn("content", fingerprint("text")),
            "node",
        )
        screened_df = store(_screen_candidates(texts_df, config))
        candidates_df = store(
            texts_df.join(screened_df.where(size("bands") > 0), "node")
        )
        entries_df = with_list_leaders(store(_index(candidates_df, config)))

        first_pass_df = _verify_pairs(
            select_leader_pairs(entries_df), candidates_df, config
        )
        components_df = connected_components(
            first_pass_df.where("linked"), "one", "other"
        )
        unresolved_df = find_unresolved_entries(
            entries_df.where("is_read"), components_df
        )
        is_oversized = col("length") > crowded_length
        prefix_df = store(
            _build_prefix_entries(
                unresolved_df.where(is_oversized), candidates_df, config
            )
        )
        remaining_df = find_unconnected_pairs(
            unresolved_df.where(~is_oversized).union(
                find_unresolved_entries(prefix_df, components_df)
            )
        )
        second_pass_df = _verify_pairs(
            remaining_df.join(first_pass_df, ["one", "other"], "left_anti"),
            candidates_df,
            config,
        )

        links_df = components_df.union(
            second_pass_df.where("linked").select("one", "other")
        )
        representative_key = struct(col("first_id").isNull(), "first_id", "content")
        nodes_df = (
            texts_df.drop("text")
            .join(screened_df.drop("bands"), "node")
            .join(
                component_minimums(links_df, candidates_df, representative_key),
                "node",
                "left",
            )
            .withColumn("keeper", coalesce("minimum", representative_key))
            .drop("minimum")
        )
        return cls(docs_df, store(nodes_df), first_pass_df.union(second_pass_df))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id) for each input row."""
        members_df = store(
            self.docs.select("doc_id", _text_fingerprint().alias("content"))
        )
        component_id = when(col("size") > 0, col("keeper.first_id")).otherwise(
            col("doc_id")
        )
        return salted_join(members_df, self.nodes, ["content"], "doc_id").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return verified pairs of distinct texts spanning the components, by minimum id per text."""
        ids_df = self.nodes.select("node", "first_id")
        return (
            self.verified.where("linked")
            .join(ids_df.toDF("one", "doc_id"), "one")
            .join(ids_df.toDF("other", "other_id"), "other")
            .select("doc_id", "other_id", "intersection", "union")
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest id in each component."""
        dedup_key = unique_column_name(self.docs)
        representatives_df = self.nodes.where("content = keeper.content AND size > 0")
        deduplicated_df = (
            self.docs.withColumn(dedup_key, fingerprint(_text_fingerprint(), "doc_id"))
            .dropDuplicates([dedup_key])
            .join(
                representatives_df.select(
                    fingerprint("content", "first_id").alias(dedup_key)
                ),
                dedup_key,
                "left_semi",
            )
        )
        blank_docs_df = self.docs.where(~coalesce(col("text").rlike(WORD), lit(False)))
        return deduplicated_df.drop(dedup_key).union(blank_docs_df)


@dataclass(frozen=True)
class _Search:
    width: int
    scheme: Bands
    block_bytes: int


def _text_fingerprint() -> Column:
    return fingerprint(col("text").cast("string"))


def _screen_candidates(texts_df: DataFrame, config: _Search) -> DataFrame:
    """Return each node's ``size`` and the ``bands`` with too few unique segments to prune it."""
    scheme = config.scheme

    def partition_sets(
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Partitions]:
        sets = Shingles.of(block["text"], config.width).hashed_sets()
        band_mask = np.stack([sets.sizes > 0, scheme.is_guest(sets.sizes)], axis=1)
        row_idx, band_offsets = np.nonzero(band_mask)
        bands = scheme.home(sets.sizes[row_idx]) + band_offsets
        return sets.sizes, row_idx, bands, Partitions.of(sets, row_idx, bands, scheme)

    def compute_signatures(block: pa.Table) -> list[np.ndarray]:
        return [partition_sets(block)[-1].wholes]

    def find_candidate_bands(block: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        sizes, row_idx, bands, partitions = partition_sets(block)
        n_unique_segments = partitions.sum_by_part(
            shared_keys.count(partitions.wholes)[:, WHOLE] == 0
        )
        is_candidate = n_unique_segments < scheme.credits(sizes[row_idx], bands)
        offsets = lengths_to_offsets(
            np.bincount(row_idx[is_candidate], minlength=len(sizes))
        )
        band_lists = list_array(bands[is_candidate], offsets)
        return pa.table({"node": block["node"], "size": sizes, "bands": band_lists})

    schema = "node long, size long, bands array<long>"
    blocks = Blocks.of(texts_df.select("node", "text"), config.block_bytes)
    return blocks.with_census(compute_signatures, find_candidate_bands, schema)


def _index(candidates_df: DataFrame, config: _Search) -> DataFrame:
    """Build inverted list entries. ``typical`` scores how widely a set's segments are shared."""
    scheme = config.scheme

    def partition_sets(block: pa.Table) -> tuple[np.ndarray, np.ndarray, Partitions]:
        sets = Shingles.of(block["text"], config.width).hashed_sets()
        band_lists = block["bands"].combine_chunks()
        row_idx = band_lists.value_parent_indices().to_numpy()
        bands = band_lists.flatten().to_numpy()
        return row_idx, bands, Partitions.of(sets, row_idx, bands, scheme)

    def compute_signatures(block: pa.Table) -> list[np.ndarray]:
        partitions = partition_sets(block)[-1]
        return [partitions.wholes, partitions.shortened]

    def build_entries(block: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        row_idx, bands, partitions = partition_sets(block)
        nodes = block["node"].to_numpy()[row_idx]
        sizes = block["size"].to_numpy()[row_idx]
        credits = np.where(bands == scheme.home(sizes), scheme.credits(sizes), 0)
        entries = partitions.entries(credits, shared_keys.count)
        # The fractional part breaks ties consistently across lists.
        leader_scores = (
            partitions.sum_by_part(shared_keys.count(partitions.wholes)[:, WHOLE])
            + nodes % 65521 / 65521
        )
        return pa.table(
            {
                "key": entries.keys,
                "node": nodes[entries.parts],
                "size": sizes[entries.parts],
                "reach": scheme.largest_partner(sizes)[entries.parts],
                "is_listed": entries.is_listed,
                "is_probe": entries.is_probe,
                "typical": leader_scores[entries.parts],
            }
        )

    blocks = Blocks.of(
        candidates_df.select("node", "size", "bands", "text"), config.block_bytes
    )
    return blocks.with_census(
        compute_signatures, build_entries, f"{_ENTRY_SCHEMA}, typical double", kinds=2
    )


def _build_prefix_entries(
    oversized_df: DataFrame, candidates_df: DataFrame, config: _Search
) -> DataFrame:
    """Build prefix-filter entries that split oversized lists by their sets' rarest shingles.

    With shingles in one global order, rarest first, two sets can overlap only from their first
    common shingle onwards. A heavily edited duplicate starts with shingles that few others contain.
    """
    threshold_pct = config.scheme.percent

    def hash_shingles(block: pa.Table) -> list[np.ndarray]:
        return [Shingles.of(block["text"], config.width).hashed_sets().members]

    def build_entries(block: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        sets = Shingles.of(block["text"], config.width).hashed_sets()
        row_idx = parent_indices(sets.sizes)
        counts = shared_keys.count(sets.members)[:, 0]
        order = np.argsort(row_idx << 32 | counts, kind="stable")
        sizes = sets.sizes[row_idx]
        max_match_size = (sizes - concat_ranges(0, sets.sizes)) * (
            100 + threshold_pct
        ) // threshold_pct - sizes
        is_indexed = block["is_listed"].to_numpy()[row_idx] & (max_match_size >= sizes)
        is_probe = block["is_probe"].to_numpy()[row_idx] & (
            100 * max_match_size >= threshold_pct * sizes
        )
        entries = {
            "key": sets.members[order].view(np.int64),
            "node": block["node"].to_numpy()[row_idx],
            "size": sizes,
            "reach": max_match_size,
            "is_listed": is_indexed,
            "is_probe": is_probe,
        }
        return pa.table(entries).filter((is_indexed | is_probe) & (counts[order] > 0))

    roles_df = oversized_df.groupBy("node").agg(
        *(bool_or(r).alias(r) for r in ("is_listed", "is_probe"))
    )
    texts_df = store(candidates_df.select("node", "text").join(roles_df, "node"))
    return Blocks.of(texts_df, config.block_bytes).with_census(
        hash_shingles, build_entries, _ENTRY_SCHEMA
    )


def _verify_pairs(
    pairs_df: DataFrame, candidates_df: DataFrame, config: _Search
) -> DataFrame:
    """Add each pair's ``intersection`` and ``union`` sizes, and whether it is ``linked``.

    Pairs are hash-partitioned over a square grid by their endpoints, so pairs in a cell can share
    texts. Oversized cells, such as those in a hot node's row, are split into multiple tiles. Each
    text is sent to a tile only once.
    """
    pairs_df = store(pairs_df)
    n_blocks = F.ceil(2 * _BYTES_PER_WORD * F.sum("size") / config.block_bytes)
    grid_size = ceil(
        sqrt(
            max(
                get_shuffle_partitions(pairs_df), pairs_df.agg(n_blocks).first()[0] or 0
            )
        )
    )
    grid_cell = pmod(xxhash64("one"), grid_size) * grid_size + pmod(
        xxhash64("other"), grid_size
    )
    assigned_df = pairs_df.withColumns(
        {"square": grid_cell, "draw": xxhash64("one", "other")}
    )
    pairs_df = with_group_aggregates(
        assigned_df, ["square"], "draw", tiles=n_blocks
    ).select("one", "other", xxhash64("square", pmod("draw", "tiles")).alias("tile"))
    tile_nodes_df = pairs_df.select(
        "tile", explode(array("one", "other")).alias("node")
    ).distinct()
    texts_df = tile_nodes_df.join(candidates_df.select("node", "text"), "node").toDF(
        "node", "tile", "text"
    )

    def compute_tile_overlaps(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        return _compute_overlaps(pairs, texts.sort_by("node"), config.width)

    schema = "one long, other long, intersection long, union long"
    overlaps_df = (
        pairs_df.groupBy("tile")
        .cogroup(texts_df.groupBy("tile"))
        .applyInArrow(compute_tile_overlaps, schema)
    )
    is_linked = 100 * col("intersection") >= config.scheme.percent * col("union")
    return store(overlaps_df.withColumn("linked", is_linked))


def _compute_overlaps(pairs: pa.Table, texts: pa.Table, shingle_size: int) -> pa.Table:
    sets = Shingles.of(texts["text"], shingle_size).exact_sets()
    shingle_ids = np.split(sets.members, sets.offsets[1:-1])
    nodes = texts["node"].to_numpy()
    left_idx, right_idx = (
        np.searchsorted(nodes, pairs[column].to_numpy()) for column in ("one", "other")
    )

    last_seen_in = np.full(sets.members.max() + 1, -1)
    intersection = np.zeros(len(pairs), np.int64)
    for i, (left, right) in enumerate(zip(left_idx.tolist(), right_idx.tolist())):
        last_seen_in[shingle_ids[left]] = left
        intersection[i] = np.count_nonzero(last_seen_in[shingle_ids[right]] == left)
    union = sets.sizes[left_idx] + sets.sizes[right_idx] - intersection
    return pa.table(
        {
            "one": pairs["one"],
            "other": pairs["other"],
            "intersection": intersection,
            "union": union,
        }
    )
