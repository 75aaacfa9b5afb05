"""Corpus-wide counts of hashed keys for texts processed in blocks.

A text has hundreds of keys and nearly all are unique, so one row per key would be several times
the size of the corpus. Instead, each block shuffles its distinct keys to aggregation buckets as
packed 32-bit remainders, and receives totals only for keys that occur more than once. A hot key
present in every text is shuffled only once per block. Colliding keys are counted together, so
counts may be overestimated but never underestimated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from chartlake.llm.arrays import binary_array, get_binary_buffers, changes
from chartlake.operators.skew import get_shuffle_partitions

_BLOCKS_PER_BUCKET = 4
_PACKED_COUNTS_SCHEMA = "block long, bucket long, keys binary, counts binary"


@dataclass(frozen=True)
class SharedKeys:
    """The keys of one block that occur more than once in the corpus."""

    keys: np.ndarray
    counts: np.ndarray
    buckets: int

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return counts with a row per key and a column per kind; zeros for keys that occur once."""
        indices = pc.index_in(
            _bucket_keys(keys, self.buckets), value_set=pa.array(self.keys)
        )
        return np.pad(self.counts, [(0, 1), (0, 0)])[indices.fill_null(-1).to_numpy()]


@dataclass(frozen=True)
class Blocks:
    """Rows hash-partitioned into ``count`` blocks. All passes in a query reuse one shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int) -> Blocks:
        """Hash-partition ``df`` into blocks with about ``block_bytes`` of ``text`` each."""
        total_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_blocks = max(get_shuffle_partitions(df), ceil(total_bytes / block_bytes))
        return cls(
            df.withColumn("block", pmod(xxhash64(*df.columns), num_blocks)), num_blocks
        )

    def receive(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``other_df`` by block and apply ``func`` to each cogroup."""
        blocks = self.rows.toDF(*self.rows.columns).groupBy("block")
        return blocks.cogroup(other_df.groupBy("block")).applyInArrow(func, schema)

    def with_census(
        self,
        extract_keys: Callable[[pa.Table], list[np.ndarray]],
        func: Callable[[pa.Table, SharedKeys], pa.Table],
        schema: str,
        kinds: int = 1,
    ) -> DataFrame:
        """Count keys across all blocks, then apply ``func`` to each block and its global counts.

        ``extract_keys`` returns a block's 64-bit keys as ``kinds`` arrays, one per occurrence kind.
        """
        num_buckets = max(
            get_shuffle_partitions(self.rows), ceil(self.count / _BLOCKS_PER_BUCKET)
        )

        def count_block_keys(block: pa.Table) -> pa.Table:
            keys_by_kind = extract_keys(block)
            one_hot = np.repeat(
                np.eye(kinds, dtype=np.uint8),
                [len(keys) for keys in keys_by_kind],
                axis=0,
            )
            keys, counts, _ = _sum_counts_by_key(
                _bucket_keys(np.concatenate(keys_by_kind), num_buckets), one_hot
            )
            return _pack(np.full(len(keys), block["block"][0].as_py()), keys, counts)

        def merge_counts(packed_counts: pa.Table) -> pa.Table:
            block_ids, keys, counts = _unpack(packed_counts, kinds)
            _, totals, inverse = _sum_counts_by_key(keys, counts)
            is_shared = (totals.sum(axis=1) > 1)[inverse]
            return _pack(
                block_ids[is_shared], keys[is_shared], totals[inverse[is_shared]]
            )

        def process_block(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
            _, keys, counts = _unpack(packed_counts, kinds)
            return func(block, SharedKeys(keys, counts.astype(np.int64), num_buckets))

        partial_counts = self.rows.groupBy("block").applyInArrow(
            count_block_keys, _PACKED_COUNTS_SCHEMA
        )
        return self.receive(
            partial_counts.groupBy("bucket").applyInArrow(
                merge_counts, _PACKED_COUNTS_SCHEMA
            ),
            process_block,
            schema,
        )


def _bucket_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket id."""
    return ((keys >> 32) * num_buckets) & 0xFFFFFFFF00000000 | keys & 0xFFFFFFFF


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed counts, and the inverse indices of ``keys``."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.stack([np.bincount(inverse, column) for column in counts.T], axis=1)
    return distinct_keys, np.minimum(totals, 0xFFFFFFFF).astype(np.uint32), inverse


def _pack(block_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack each run of consecutive keys with the same block and bucket into one row."""
    bucket_ids = (keys >> 32).astype(np.int64)
    starts = np.flatnonzero(changes(block_ids) | changes(bucket_ids))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": block_ids[starts],
            "bucket": bucket_ids[starts],
            "keys": binary_array(keys.astype(np.uint32), offsets).cast(pa.binary()),
            "counts": binary_array(counts.ravel(), offsets * counts.shape[1]).cast(
                pa.binary()
            ),
        }
    )


def _unpack(
    packed_counts: pa.Table, kinds: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    remainders, offsets = get_binary_buffers(packed_counts["keys"])
    keys_per_row = np.diff(offsets) // 4
    bucket_ids = np.repeat(packed_counts["bucket"].to_numpy(), keys_per_row).astype(
        np.uint64
    )
    return (
        np.repeat(packed_counts["block"].to_numpy(), keys_per_row),
        bucket_ids << 32 | remainders.view(np.uint32),
        get_binary_buffers(packed_counts["counts"])[0]
        .view(np.uint32)
        .reshape(-1, kinds),
    )
