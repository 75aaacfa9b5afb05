"""Partition-based signatures for a set similarity join.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015). Similar sets differ in at most H tokens. Tokens are hashed into segments, and each
segment gets 0, 1 or 2 credits from a probe budget of H + 1. By the pigeonhole principle, the two
sets differ in some segment by fewer tokens than it has credits, so that segment matches exactly or
after one deletion. Any allocation finds every match, so each set picks the one with the shortest
posting lists.

The number of segments depends on the *size band*. A pair is matched in the band of its larger set,
so each set is assigned to its own band and, if it is large enough, replicated to the next.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chartlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from chartlake.llm.shingles import Sets

# Signature types: a whole segment, and a segment with one token deleted.
WHOLE, SHORTENED = range(2)

_MAX_SET_SIZE = 1 << 31
# Having more segments than credits lets a set avoid probing its most frequent segments.
_SEGMENTS_PER_CREDIT = 1.15


class Bands:
    """Set size bands for a Jaccard similarity threshold of ``percent`` / 100."""

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")
        self.percent = percent
        starts = [1]
        while starts[-1] <= _MAX_SET_SIZE:
            min_band_end = self.largest_partner(self.largest_partner(starts[-1]))
            starts.append(max(min_band_end, starts[-1] * 3 // 2) + 1)
        self._starts = np.array(starts)
        self._tops = self._starts[1:] - 1
        max_credits = self.credits(self._tops, np.arange(len(self._tops)))
        self.segments = np.ceil(max_credits * _SEGMENTS_PER_CREDIT).astype(np.int64)

    def home(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index for each set size."""
        return np.searchsorted(self._starts, sizes, "right") - 1

    def is_guest(self, sizes: np.ndarray) -> np.ndarray:
        """Return whether a set of each size can match a set in the next band."""
        return self.home(self.largest_partner(sizes)) > self.home(sizes)

    def credits(self, sizes: np.ndarray, bands: np.ndarray | None = None) -> np.ndarray:
        """Return the probe budget: the maximum number of tokens a match can differ by, plus one.

        Considers matches in ``bands`` if given, otherwise matches no larger than the set itself.
        """
        max_match_sizes = sizes
        if bands is not None:
            max_match_sizes = np.minimum(self.largest_partner(sizes), self._tops[bands])
        return (sizes + max_match_sizes) * (100 - self.percent) // (
            100 + self.percent
        ) + 1

    def largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the size of the largest set that can match a set of the given size."""
        return size * 100 // self.percent


class Entries(NamedTuple):
    """Inverted index entries. Each part is indexed under its key, probes that key, or both."""

    keys: np.ndarray
    parts: np.ndarray
    is_listed: np.ndarray
    is_probe: np.ndarray


@dataclass(frozen=True)
class Partitions:
    """Sets partitioned into segments. A *part* is one set partitioned for one band.

    A segment's signature is the sum of its tokens and a per-segment constant, so a token can be
    deleted by subtracting it.
    """

    segments_per_part: np.ndarray
    wholes: np.ndarray
    tokens: np.ndarray
    segment_of_token: np.ndarray

    @classmethod
    def of(
        cls, sets: Sets, rows: np.ndarray, bands: np.ndarray, scheme: Bands
    ) -> Partitions:
        """Partition the set at index ``rows[i]`` into the segments of ``bands[i]``, for each i."""
        sizes = sets.sizes[rows]
        segment_counts = scheme.segments[bands]
        tokens = sets.members[concat_ranges(sets.offsets[rows], sizes)]
        local_ids = (tokens >> 33).astype(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        segment_of_token = (
            np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes) + local_ids
        )
        signatures = mix64(concat_ranges((bands + 1) << 32, segment_counts))
        np.add.at(signatures, segment_of_token, tokens)
        return cls(segment_counts, signatures, tokens, segment_of_token)

    @property
    def shortened(self) -> np.ndarray:
        """The one-deletion neighbourhood: for each token, its segment's signature without it."""
        return self.wholes[self.segment_of_token] - self.tokens

    def sum_by_part(self, per_segment: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(per_segment)[lengths_to_offsets(self.segments_per_part)]
        )

    def entries(
        self, credits: np.ndarray, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> Entries:
        """Build index entries for every part, and allocate its ``credits`` to the cheapest probes.

        ``get_counts`` returns the lengths of a signature's two posting lists, or zeros if it occurs
        only once. Entries that cannot match another set are omitted.
        """
        whole_sigs = self.wholes
        deletion_sigs = self.shortened
        counts = get_counts(whole_sigs)
        n_equal = np.maximum(counts[:, WHOLE] - 1, 0)
        n_longer = counts[:, SHORTENED]
        n_shorter = get_counts(deletion_sigs)[:, WHOLE]
        n_near_matches = n_longer + np.bincount(
            self.segment_of_token, n_shorter, len(whole_sigs)
        )
        allocated = self._allocate(credits, n_equal, n_near_matches.astype(np.int64))

        def build_entries(
            signatures, kind, segments, mask, is_indexed, is_probe
        ) -> Entries:
            flags = (
                np.broadcast_to(flag, mask.shape)[mask]
                for flag in (is_indexed, is_probe)
            )
            keys = (signatures[mask] << 1 | kind).view(np.int64)
            return Entries(keys, part_of_segment[segments[mask]], *flags)

        part_of_segment = parent_indices(self.segments_per_part)
        segment_ids = np.arange(len(whole_sigs))
        token_segments = self.segment_of_token
        probe_deletions = allocated == 2
        groups = (
            build_entries(
                whole_sigs,
                WHOLE,
                segment_ids,
                n_equal + n_longer > 0,
                True,
                (allocated > 0) & (n_equal > 0),
            ),
            build_entries(
                deletion_sigs, SHORTENED, token_segments, n_shorter > 0, True, False
            ),
            build_entries(
                whole_sigs,
                SHORTENED,
                segment_ids,
                probe_deletions & (n_longer > 0),
                False,
                True,
            ),
            build_entries(
                deletion_sigs,
                WHOLE,
                token_segments,
                probe_deletions[token_segments] & (n_shorter > 0),
                False,
                True,
            ),
        )
        return Entries(*map(np.concatenate, zip(*groups)))

    def _allocate(
        self, credits: np.ndarray, first_cost: np.ndarray, second_cost: np.ndarray
    ) -> np.ndarray:
        """Greedily allocate credits to segments, by the cost of their first and second credits."""
        parts = np.tile(parent_indices(self.segments_per_part), 2)
        # A second credit can only be allocated after the first, so it must cost at least as much.
        costs = np.minimum(
            np.concatenate([first_cost, np.maximum(first_cost, second_cost)]),
            0xFFFFFFFF,
        )
        order = np.argsort(parts << 32 | costs, kind="stable")
        selected = order[
            concat_ranges(2 * lengths_to_offsets(self.segments_per_part)[:-1], credits)
        ]
        return np.bincount(selected % len(first_cost), minlength=len(first_cost))
