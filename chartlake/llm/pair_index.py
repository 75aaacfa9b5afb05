"""Vectorised byte-pair encoding (BPE) of a batch of words, using an index of pair positions."""

import heapq
from collections.abc import Iterator

import numpy as np

from chartlake.llm.arrays import changes, lengths_to_offsets

_NONE = -1


class MergeRules:
    """BPE merge rules as rows of (left, right, merged) token ids, ranked by row number."""

    def __init__(self, rules: np.ndarray):
        self.left, self.right, self.merged = rules.astype(np.int64).reshape(-1, 3).T
        ranks = np.arange(len(self.merged))
        rank_by_token = np.full(int(rules.max(initial=0)) + 1, _NONE)
        np.maximum.at(rank_by_token, self.merged, ranks)
        if (
            np.maximum(rank_by_token[self.left], rank_by_token[self.right]) >= ranks
        ).any():
            raise ValueError(
                "every merge must come after the merges that make its parts"
            )
        pairs = self.left << 32 | self.right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NONE)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if no rule matches."""
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


class _PairIndex:
    """An index from merge rank to pair start positions. Stale entries are skipped on read."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NONE)
        self._lists: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Record the ranks of the pairs that now start at ``positions``."""
        self.rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(changes(ranks))
        bounds = [*starts.tolist(), len(entries)]
        for rank, start, end in zip(ranks[starts].tolist(), bounds, bounds[1:]):
            if rank not in self._lists:
                self._lists[rank] = []
                heapq.heappush(self._active, rank)
            self._lists[rank].append(positions[start:end])

    def ascending(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield (rank, positions) for each rank that still occurs, lowest first."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._lists.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                yield rank, positions


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merge rules to concatenated words, returning the tokens and the token count per word.

    Symbols form a doubly linked list. Each iteration merges all occurrences of the lowest active
    rank across all words, then indexes the new pairs on either side by rank.
    """
    offsets = lengths_to_offsets(lengths)
    # A single sentinel symbol that matches no rule is linked before and after every word.
    sentinel = len(symbols)
    symbols = np.append(symbols.astype(np.int64), _NONE)
    next_pos = np.arange(1, sentinel + 2)
    prev_pos = np.arange(-1, sentinel)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel

    index = _PairIndex(sentinel + 1)
    index.update(np.arange(sentinel + 1), rules.rank(symbols, symbols[next_pos]))
    for rank, positions in index.ascending():
        if rules.left[rank] == rules.right[rank]:
            positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        symbols[positions] = rules.merged[rank]
        symbols[right_positions] = index.rank_at[right_positions] = _NONE
        next_pos[positions], prev_pos[successors] = successors, positions
        predecessors = prev_pos[positions]
        affected = np.concatenate(
            [predecessors[index.rank_at[predecessors] != rank], positions]
        )
        index.update(
            affected, rules.rank(symbols[affected], symbols[next_pos[affected]])
        )

    is_token = symbols != _NONE
    return symbols[is_token], np.diff(lengths_to_offsets(is_token)[offsets])


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting with the leftmost."""
    indices = np.arange(len(positions))
    is_run_start = np.roll(next_pos[positions], 1) != positions
    return positions[
        (indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))) % 2 == 0
    ]
