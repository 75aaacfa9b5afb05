"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always True."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers for hashing a sequence's elements."""
    return mix64(np.arange(1, count + 1)) | 1


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_binary_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column, treating nulls as empty."""
    values = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def read_unaligned(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """Return the integer at every byte offset of ``data``, extended by ``padding`` zero bytes."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given undirected edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
