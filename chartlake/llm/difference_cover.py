"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the
suffixes at cover positions, about a fifth of the total, are ranked in advance. For any two suffixes,
a common shift of less than ``PERIOD`` bytes puts both on cover positions. One rank comparison thus
breaks a tie of any length, and the suffix array can be produced one small bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from chartlake.llm.arrays import changes, read_unaligned

# A perfect difference set: each remainder modulo the period is a difference of two members.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_SHIFT_INTO_COVER = np.array(
    [
        [
            min(
                s
                for s in range(PERIOD)
                if (i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER
            )
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ]
)
_SPLITTER_CANDIDATES = 64


class _Ordering:
    """Suffix sort state: ``tied`` holds unresolved indices, ``heads`` each index's group start."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.tied = np.arange(len(suffixes))
        self.heads = np.zeros(len(suffixes), np.int64)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied suffixes by an additional 32-bit key."""
        composite_keys = self.heads[self.tied] << 32 | keys
        order = np.argsort(composite_keys)
        self.suffixes[self.tied] = self.suffixes[self.tied[order]]
        is_group_start = changes(composite_keys[order])
        self.heads[self.tied] = np.maximum.accumulate(
            np.where(is_group_start, self.tied, 0)
        )
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


class SuffixSorter:
    """Sorts the suffixes of a single text shorter than 2**30 bytes."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._quads = read_unaligned(text, ">u4", PERIOD)
        # Give positions past the end decreasing negative ranks so that shorter suffixes sort first.
        self._ranks = np.zeros(self._size + PERIOD, np.int32)
        self._ranks[self._size :] = -1 - np.arange(PERIOD)
        self._rank_cover_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield ``suffixes`` in sorted order, in buckets of at most ``bucket_size``."""
        pending = [suffixes] if len(suffixes) else []
        while pending:
            bucket = pending.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
                continue
            candidates = self._sort(
                bucket[:: max(1, len(bucket) // _SPLITTER_CANDIDATES)]
            )
            is_less = self._precedes(bucket, candidates[len(candidates) // 2])
            pending += [bucket[~is_less], bucket[is_less]]

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes match.

        Both suffixes in each pair must be at least ``length`` bytes long.
        """
        matching = np.arange(len(left))
        for depth in range(0, length, 4):
            diff_bits = (
                self._quads[left[matching] + depth]
                ^ self._quads[right[matching] + depth]
            )
            matching = matching[diff_bits >> 8 * max(0, depth + 4 - length) == 0]
        is_match = np.zeros(len(left), bool)
        is_match[matching] = True
        return is_match

    def _rank_cover_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling.

        This works because a cover position plus a multiple of ``PERIOD`` is also a cover position.
        """
        sample = (np.arange(0, self._size, PERIOD)[:, None] + COVER).ravel()
        ordering = self._by_first_period(sample[sample < self._size])
        self._ranks[ordering.suffixes] = ordering.heads
        depth = PERIOD
        while len(tied_indices := ordering.tied):
            shifted = ordering.suffixes[tied_indices] + depth
            ranks = self._ranks[np.minimum(shifted, self._size)] - np.maximum(
                shifted - self._size, 0
            )
            ordering.refine(ranks + depth)
            self._ranks[ordering.suffixes[tied_indices]] = ordering.heads[tied_indices]
            depth *= 2

    def _by_first_period(self, suffixes: np.ndarray) -> _Ordering:
        ordering = _Ordering(suffixes)
        for depth in range(0, PERIOD, 4):
            ordering.refine(self._quads[ordering.suffixes[ordering.tied] + depth])
        return ordering

    def _sort(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by the first period, then quicksort all tied groups at once by sample rank."""
        ordering = self._by_first_period(bucket)
        tied_indices = np.random.default_rng(0).permutation(ordering.tied)
        tied = ordering.suffixes[tied_indices]
        heads = ordering.heads[tied_indices]
        pivots = np.empty_like(ordering.heads)
        num_less = np.empty_like(ordering.heads)
        while len(tied):
            pivots[heads], num_less[heads] = tied, 0
            is_less = self._precedes_by_sample(tied, pivots[heads])
            np.add.at(num_less, heads[is_less], 1)
            is_pivot = tied == pivots[heads]
            pivot_indices = heads + num_less[heads]
            ordering.suffixes[pivot_indices[is_pivot]] = tied[is_pivot]
            tied = tied[~is_pivot]
            heads = np.where(is_less, heads, pivot_indices + 1)[~is_pivot]
        return ordering.suffixes

    def _precedes(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        is_less = np.zeros(len(suffixes), bool)
        matching = np.arange(len(suffixes))
        for depth in range(0, PERIOD, 4):
            keys = self._quads[suffixes[matching] + depth]
            splitter_key = self._quads[splitter + depth]
            is_less[matching] = keys < splitter_key
            matching = matching[keys == splitter_key]
        is_less[matching] = self._precedes_by_sample(suffixes[matching], splitter)
        return is_less

    def _precedes_by_sample(
        self, left: np.ndarray, right: np.ndarray | int
    ) -> np.ndarray:
        """Return whether ``left`` sorts before ``right``, given that their first periods match."""
        shift = _SHIFT_INTO_COVER[left % PERIOD, right % PERIOD]
        return self._ranks[left + shift] < self._ranks[right + shift]
