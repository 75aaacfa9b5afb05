"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a byte string of the minimum match length. Its *anchor* (minimizer) is the smallest
hash among its substrings of half that length, so identical windows have the same anchor regardless
of position. Consecutive windows with the same anchor form a *segment*.

1. Count anchors across the corpus. A segment with a unique anchor cannot contain duplicates.
2. Shuffle the remaining segments by anchor, so all occurrences of a window land in the same shard.
3. Sort each shard's suffixes one bucket at a time (see ``difference_cover``). Adjacent suffixes
   that share a window-length prefix are duplicates; only those in the earliest document are kept.
4. Shuffle the duplicate positions back to their document blocks and remove the covered bytes.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from chartlake.llm.arrays import (
    binary_array,
    get_binary_buffers,
    changes,
    list_array,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    read_unaligned,
)
from chartlake.llm.census import Blocks, SharedKeys
from chartlake.llm.difference_cover import SuffixSorter

_HASH_BATCH_SIZE = 1 << 15
_WINDOWS_PER_BATCH = 1 << 17
_SHARD_INPUT_SCHEMA = (
    "shard long, block long, doc_ids binary, starts binary, windows binary, text binary"
)
_DUPLICATE_RUNS_SCHEMA = "block long, starts binary, windows binary"
_RESULT_SCHEMA = """doc_id long, n_bytes long, removed array<struct<start: long, end: long>>,
    kept binary"""


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = 4 << 20,
    bucket_size: int = 1 << 16,
    hot_segments: int = 1 << 16,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Reads ``doc_id`` and ``text``, and returns one row per input row: ``doc_id``, ``n_bytes``, the
    maximal ``removed`` byte spans (end exclusive) and the ``kept`` bytes. A removal may split a
    UTF-8 character. Matches never cross document boundaries and are evaluated against the original
    input, not the deduplicated text.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are ignored.

    The tuning parameters do not affect the result. Each task holds ``block_bytes`` of documents, or
    a single larger document, and sorts ``bucket_size`` suffixes at a time. To limit skew, windows
    whose anchor has more than ``hot_segments`` segments are spread across all shards by window hash.
    """
    if length < 1 or bucket_size < 1:
        raise ValueError("length and bucket_size must be positive")
    text = coalesce(col("text").cast("binary"), lit(b""))
    blocks = Blocks.of(
        docs.select(col("doc_id").cast("long"), text.alias("text")), block_bytes
    )
    num_shards = blocks.count

    def extract_anchors(rows: pa.Table) -> list[np.ndarray]:
        segments = _Block(rows, length).segments()
        # Weight by size: periodic text yields long segments that cost as much as many normal ones.
        return [np.repeat(segments.anchors, 1 + segments.windows // (length + 1))]

    def build_shard_inputs(rows: pa.Table, shared_keys: SharedKeys) -> pa.Table:
        return _Block(rows, length).shipments(shared_keys, num_shards, hot_segments)

    def find_duplicates(shard_inputs: pa.Table) -> pa.Table:
        return _find_shard_duplicates(shard_inputs, length, bucket_size)

    def remove_duplicates(rows: pa.Table, duplicate_runs: pa.Table) -> pa.Table:
        return _Block(rows, length).without(duplicate_runs)

    shard_inputs = blocks.with_census(
        extract_anchors, build_shard_inputs, _SHARD_INPUT_SCHEMA
    )
    return blocks.receive(
        shard_inputs.groupBy("shard").applyInArrow(
            find_duplicates, _DUPLICATE_RUNS_SCHEMA
        ),
        remove_duplicates,
        _RESULT_SCHEMA,
    )


class _Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows; ``starts`` are byte offsets within the block."""

    doc_ids: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def select(self, rows: np.ndarray | slice) -> _Segments:
        return _Segments(*(column[rows] for column in self))

    def followed_by(self, other: _Segments) -> _Segments:
        return _Segments(*map(np.concatenate, zip(self, other)))


class _Block:
    """Concatenated documents, sorted so that their order is the same in every pass."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.length = length
        self.data, self.offsets = get_binary_buffers(self.rows["text"])
        self.words = read_unaligned(self.data, "<u8", length)

    def segments(self) -> _Segments:
        """Return segments covering every window of the documents with a non-null id."""
        anchor_starts, anchors = self._anchor_changes()
        start_limits = np.maximum(self.offsets[1:] - self.length + 1, self.offsets[:-1])
        boundaries = np.sort(
            np.concatenate([anchor_starts, self.offsets, start_limits])
        )
        boundaries = boundaries[changes(boundaries)]
        starts = boundaries[:-1]
        doc_indices = np.searchsorted(self.offsets, starts, "right") - 1
        doc_ids = self.rows["doc_id"]
        return _Segments(
            doc_ids.fill_null(0).to_numpy()[doc_indices],
            starts,
            np.diff(boundaries),
            anchors[np.searchsorted(anchor_starts, starts, "right") - 1],
        ).select(
            (starts < start_limits[doc_indices])
            & doc_ids.is_valid().to_numpy()[doc_indices]
        )

    def shipments(
        self, shared_keys: SharedKeys, num_shards: int, hot_segments: int
    ) -> pa.Table:
        """Pack the candidate duplicate segments into one row per shard.

        Identical segments are deduplicated locally first, so a common passage is shuffled once per
        block. Its duplicates in later documents need no sorting and are sent in a row without text.
        """
        segments = self.segments()
        anchor_counts = shared_keys.count(segments.anchors)[:, 0]
        segments, duplicates = self._combine(segments.select(anchor_counts > 1))
        is_hot = shared_keys.count(segments.anchors)[:, 0] > hot_segments
        shard_inputs = self._parcels(segments.select(~is_hot), duplicates, num_shards)
        hot_windows = self._single_windows(segments.select(is_hot))
        for start in range(0, len(hot_windows.starts), _WINDOWS_PER_BATCH):
            batch = hot_windows.select(slice(start, start + _WINDOWS_PER_BATCH))
            shard_inputs += self._parcels(*self._combine(batch), num_shards)
        return pa.Table.from_pylist(shard_inputs)

    def without(self, duplicate_runs: pa.Table) -> pa.Table:
        """Return the documents with all bytes covered by duplicate windows removed."""
        starts = _unpack_integers(duplicate_runs["starts"], np.int32)
        order = np.argsort(starts)
        ends = (
            starts
            + _unpack_integers(duplicate_runs["windows"], np.int32)
            + self.length
            - 1
        )
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_span_start = changes(np.searchsorted(self.offsets, starts, "right"))
        is_span_start |= starts > np.roll(ends, 1)
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        span_offsets = np.searchsorted(starts, self.offsets)
        doc_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        edges = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(self.data)]]
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        ]
        kept_offsets = self.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_bytes": np.diff(self.offsets),
                "removed": list_array(spans, span_offsets),
                "kept": binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
            }
        )

    def _hashes(self, positions: np.ndarray | slice, width: int) -> np.ndarray:
        """Hash the ``width`` bytes starting at each position."""
        hashes = np.uint64(0)
        for offset, multiplier in zip(
            range(0, width, 8), odd_multipliers(width // 8 + 1)
        ):
            words = self.words[offset:][positions] << 8 * max(0, offset + 8 - width)
            hashes = (hashes ^ hashes >> 32 ^ words) * multiplier
        return hashes

    def _anchor_changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the new anchor at each."""
        width = (self.length + 1) // 2
        hashes_per_window = self.length - width + 1
        positions = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(self.data), _HASH_BATCH_SIZE):
            end = min(start + _HASH_BATCH_SIZE, len(self.data))
            minima = self._hashes(slice(start, end + hashes_per_window - 1), width)
            covered = 1
            while step := min(covered, hashes_per_window - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            change_indices = np.flatnonzero(changes(minima))
            positions.append(start + change_indices)
            anchors.append(minima[change_indices])
        positions = np.concatenate(positions)
        anchors = np.concatenate(anchors)
        is_new = changes(anchors)
        return positions[is_new], mix64(anchors[is_new])

    def _parcels(
        self, segments: _Segments, duplicates: _Segments, num_shards: int
    ) -> list[dict]:
        block_id = self.rows["block"][0].as_py()
        shard_inputs = [_pack_shard_input(block_id, block_id, duplicates, b"")]
        shard_ids = segments.anchors % num_shards
        order = np.argsort(shard_ids, kind="stable")
        compressor = zstandard.ZstdCompressor(level=1)
        for rows in np.split(order, np.flatnonzero(changes(shard_ids[order])))[1:]:
            subset = segments.select(rows)
            text = compressor.compress(b"".join(self._texts(subset)))
            shard_inputs.append(
                _pack_shard_input(int(shard_ids[rows[0]]), block_id, subset, text)
            )
        return shard_inputs

    def _single_windows(self, segments: _Segments) -> _Segments:
        starts = concat_ranges(segments.starts, segments.windows)
        doc_ids = np.repeat(segments.doc_ids, segments.windows)
        hashes = mix64(self._hashes(starts, self.length))
        return _Segments(doc_ids, starts, np.ones_like(starts), hashes)

    def _texts(self, segments: _Segments) -> list[bytes]:
        data = memoryview(self.data)
        ends = segments.starts + segments.windows + self.length - 1
        return [
            data[a:b].tobytes() for a, b in zip(segments.starts.tolist(), ends.tolist())
        ]

    def _combine(self, segments: _Segments) -> tuple[_Segments, _Segments]:
        """Split segments into originals and exact duplicates of this block's earlier documents."""
        codes = (
            pa.array(self._texts(segments), pa.large_binary())
            .dictionary_encode()
            .indices
        )
        is_duplicate = segments.doc_ids > _min_doc_id_by_group(
            codes.to_numpy(), segments.doc_ids
        )
        return segments.select(~is_duplicate), segments.select(is_duplicate)


def _pack_shard_input(
    shard_id: int, block_id: int, segments: _Segments, text: bytes
) -> dict:
    return {
        "shard": shard_id,
        "block": block_id,
        "doc_ids": segments.doc_ids.tobytes(),
        "starts": segments.starts.astype(np.int32).tobytes(),
        "windows": segments.windows.astype(np.int32).tobytes(),
        "text": text,
    }


def _unpack_integers(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return get_binary_buffers(column)[0].view(dtype).astype(np.int64)


def _min_doc_id_by_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id in each element's group."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids]


def _find_shard_duplicates(
    shard_inputs: pa.Table, length: int, bucket_size: int
) -> pa.Table:
    """Find runs of windows that also occur in an earlier document, packed into rows by block."""
    has_text = np.diff(get_binary_buffers(shard_inputs["text"])[1]) > 0
    known_runs = shard_inputs.filter(~has_text).select(["block", "starts", "windows"])
    shard_inputs = shard_inputs.filter(has_text)
    doc_ids = _unpack_integers(shard_inputs["doc_ids"], np.int64)
    starts = _unpack_integers(shard_inputs["starts"], np.int32)
    windows = _unpack_integers(shard_inputs["windows"], np.int32)
    segment_counts = np.diff(get_binary_buffers(shard_inputs["doc_ids"])[1]) // 8
    block_ids = np.repeat(shard_inputs["block"].to_numpy(), segment_counts)

    text = b"".join(
        map(zstandard.ZstdDecompressor().decompress, shard_inputs["text"].to_pylist())
    )
    segments = binary_array(
        np.frombuffer(text, np.uint8), lengths_to_offsets(windows + length - 1)
    )
    segments = segments.dictionary_encode()
    codes = segments.indices.to_numpy()
    is_duplicate = doc_ids > _min_doc_id_by_group(codes, doc_ids)
    segment_runs = _pack_duplicate_runs(
        block_ids[is_duplicate], starts[is_duplicate], windows[is_duplicate]
    )

    data, offsets = get_binary_buffers(segments.dictionary)
    interval_ids = _lcp_intervals(data, offsets, length, bucket_size)
    counts = np.where(is_duplicate, 0, windows)
    window_doc_ids = np.repeat(doc_ids, counts)
    is_duplicate_window = window_doc_ids > _min_doc_id_by_group(
        interval_ids[concat_ranges(offsets[codes], counts)], window_doc_ids
    )
    positions = concat_ranges(starts, counts)[is_duplicate_window]
    window_runs = _pack_duplicate_runs(
        np.repeat(block_ids, counts)[is_duplicate_window],
        positions,
        np.ones_like(positions),
    )
    return pa.concat_tables(
        [known_runs.cast(segment_runs.schema), segment_runs, window_runs]
    )


def _lcp_intervals(
    data: np.ndarray, offsets: np.ndarray, length: int, bucket_size: int
) -> np.ndarray:
    """Label each window position with an LCP interval id, equal exactly for identical windows."""
    sorter = SuffixSorter(data)
    interval_ids = np.zeros(len(data), np.int32)
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    last_suffix = None
    for bucket in sorter.sorted_buckets(suffixes, bucket_size):
        previous = np.append(
            bucket[0] if last_suffix is None else last_suffix, bucket[:-1]
        )
        is_interval_start = ~sorter.share_prefix(bucket, previous, length)
        interval_ids[bucket] = interval_ids[previous[0]] + np.cumsum(is_interval_start)
        last_suffix = bucket[-1]
    return interval_ids


def _pack_duplicate_runs(
    block_ids: np.ndarray, starts: np.ndarray, windows: np.ndarray
) -> pa.Table:
    """Merge adjacent runs of windows and pack each block's runs into a row."""
    ends = starts + windows
    is_run_start = changes(block_ids) | (starts != np.roll(ends, 1))
    block_ids = block_ids[is_run_start]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    block_starts = np.flatnonzero(changes(block_ids))
    offsets = np.append(block_starts, len(block_ids))
    return pa.table(
        {
            "block": block_ids[block_starts],
            "starts": binary_array(starts.astype(np.int32), offsets).cast(pa.binary()),
            "windows": binary_array((ends - starts).astype(np.int32), offsets).cast(
                pa.binary()
            ),
        }
    )
