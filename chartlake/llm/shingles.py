"""Word shingle (n-gram) sets for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from chartlake.llm.arrays import (
    changes,
    to_contiguous_array,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


class Sets(NamedTuple):
    """Sets stored as a flat array with offsets, each sorted in ascending order."""

    members: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Shingles:
    """All ``width``-word shingles of each text, stored as start indices into ``words``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words is padded with empty strings to form one shingle; a text with no words has no shingles.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(to_contiguous_array(texts).fill_null(""))
        )
        tokens = token_lists.flatten()
        encoded = pa.concat_arrays(
            [pa.array([""], tokens.type), tokens]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()[1:]
        is_word = codes != 0
        word_counts = np.diff(
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        )

        padding = np.maximum(width - word_counts, 0)
        words = np.insert(codes[is_word], np.repeat(np.cumsum(word_counts), padding), 0)
        shingle_counts = np.where(word_counts > 0, word_counts + padding - width + 1, 0)
        starts = concat_ranges(
            lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        return cls(
            encoded.dictionary, words, starts, lengths_to_offsets(shingle_counts), width
        )

    def hashed_sets(self) -> Sets:
        """Return each text's shingle set as 64-bit hashes that are comparable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.words
        ]
        sums = np.zeros(len(word_hashes), np.uint64)
        for position, multiplier in enumerate(odd_multipliers(self.width)):
            sums[: len(sums) - position] += word_hashes[position:] * multiplier
        return self._distinct(mix64(sums[self.starts]))

    def exact_sets(self) -> Sets:
        """Return each text's shingle set as collision-free codes, valid only within this batch."""
        rows = np.stack(
            [self.words[self.starts + i] for i in range(self.width)], axis=1
        )
        packed = pa.Array.from_buffers(
            pa.binary(rows.itemsize * self.width), len(rows), [None, pa.py_buffer(rows)]
        )
        return self._distinct(
            packed.dictionary_encode().indices.to_numpy().astype(np.intp)
        )

    def _distinct(self, values: np.ndarray) -> Sets:
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = changes(values)
        is_first[self.offsets[self.offsets < len(values)]] = True
        return Sets(values[is_first], lengths_to_offsets(is_first)[self.offsets])
