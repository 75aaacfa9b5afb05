"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells.

Based on Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using MapReduce"
(2012). One extra coordinate lifts all data onto a sphere, where a higher inner product with a
query means a smaller distance, so the triangle inequality applies.

1. Assign queries and data to the cell of their nearest pivot, and compute per-cell statistics.
2. Use the statistics to bound the distance to the k-th neighbour of every query in a cell.
3. Group nearby query cells, and replicate to each group only the data its bounds cannot prune.
4. Score each group in tiles of bounded size, and merge the per-tile top-k results.

Pruning is effective on clustered data but weak on uniform high-dimensional data, where the join
degrades to a block nested loop join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, row_number, size, sqrt

from chartlake.llm.frames import TILE, limit_arrow_batch_size, store, assign_tiles
from chartlake.llm.vectors import (
    sample_by_hash,
    chunk_slices,
    is_finite,
    to_matrix,
    nearest,
    squared_distances,
    normalize_rows,
)

# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-5
_LONG = np.iinfo(np.int64)
_POINT_SCHEMA = "id long, vector array<long>"
_ROUTED_SCHEMA = f"{_POINT_SCHEMA}, group long, row_slices long, column_slices long"
_SCORED_SCHEMA = "query_id long, id long, score long"


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 1024,
    tile_queries: int = 2048,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs need an ``id`` and an integer ``vector``; other columns are ignored. A query never
    matches the row with its own id, ties go to the smaller id, and all candidates are returned if
    there are fewer than ``k``. Rows with a null id, vector or component are dropped, and rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Scores are
    clamped to the range of a long.

    The tuning parameters do not affect the result. Each task holds about ``tile_queries`` queries
    and ``tile_rows`` data rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    scored = VoronoiJoin.prepare(
        queries, data, k, max_pivots, tile_queries, tile_rows
    ).solve()
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return scored.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class VoronoiJoin:
    """A kNN join with queries assigned to groups and data replicated to the groups that need it."""

    queries: DataFrame
    replicas: DataFrame
    width: int
    k: int

    @classmethod
    def prepare(
        cls,
        queries: DataFrame,
        data: DataFrame,
        k: int,
        max_pivots: int,
        tile_queries: int,
        tile_rows: int,
    ) -> VoronoiJoin:
        """Partition both sides, and derive the groups and pruning bounds from cell statistics."""
        limit_arrow_batch_size(data.sparkSession)
        queries = store(_clean_vectors(queries))
        data = store(_clean_vectors(data))
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        num_rows, width, max_norm = data.agg(
            F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
        ).first()
        width = max(width or 0, queries.agg(F.max(size("vector"))).first()[0] or 0)
        sphere = _Sphere(width, max_norm or 1.0)

        sample = sample_by_hash(
            data, col("id"), num_rows + 1, min(max_pivots, isqrt(num_rows) + 1)
        )
        pivots = (
            sphere.lift_data(sample["vector"])
            if len(sample)
            else np.zeros((1, width + 1))
        )
        queries = store(_assign_cells(queries, sphere.lift_queries, pivots))
        data = store(_assign_cells(data, sphere.lift_data, pivots))

        # Keep k + 1 distances, because the nearest row may be a self-match.
        query_cells = _Cells.of(queries, len(pivots), 0)
        data_cells = _Cells.of(data, len(pivots), k + 1)
        groups = _Groups.of(pivots, query_cells, data_cells, tile_queries, tile_rows)
        return cls(
            queries.mapInArrow(groups.route_queries, _ROUTED_SCHEMA),
            data.mapInArrow(groups.replicate_data, _ROUTED_SCHEMA),
            width,
            k,
        )

    def solve(self) -> DataFrame:
        """Return the top ``k`` candidates for each query within each tile."""
        width, k = self.width, self.k

        def score_tile(queries: pa.Table, data: pa.Table) -> pa.Table:
            return _top_k_rows(queries, data.sort_by("id"), width, k)

        queries, data = assign_tiles(self.queries, self.replicas, "id")
        tiles = queries.groupBy("group", *TILE).cogroup(data.groupBy("group", *TILE))
        return tiles.applyInArrow(score_tile, _SCORED_SCHEMA)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.where(col("id").isNotNull() & is_finite(col("vector")))
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


@dataclass(frozen=True)
class _Sphere:
    """Maps vectors to a unit sphere with one extra dimension, where closer points score higher."""

    width: int
    longest: float

    def lift_data(self, vectors: pa.Array) -> np.ndarray:
        scaled = to_matrix(vectors, self.width) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        return normalize_rows(to_matrix(vectors, self.width + 1))


def _assign_cells(
    points: DataFrame, lift: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add each point's ``cell`` and its ``distance`` from that cell's pivot."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifted = lift(batch["vector"])
            cells = nearest(lifted, pivots)
            distances = np.linalg.norm(lifted - pivots[cells], axis=1)
            yield batch.append_column("cell", cells).append_column(
                "distance", distances
            )

    return points.mapInArrow(assign, f"{_POINT_SCHEMA}, cell long, distance double")


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics: point count, maximum distance to the pivot, and smallest distances."""

    counts: np.ndarray
    radii: np.ndarray
    closest: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, num_pivots: int, num_closest: int) -> _Cells:
        cells = cls(
            np.zeros(num_pivots, np.int64),
            np.zeros(num_pivots),
            np.full((num_pivots, num_closest), np.inf),
        )
        cell_stats = points.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, count, radius in cell_stats.collect():
            cells.counts[cell], cells.radii[cell] = count, radius
        rank_col = (
            row_number()
            .over(Window.partitionBy("cell").orderBy("distance"))
            .alias("place")
        )
        closest = points.select("cell", rank_col, "distance").where(
            col("place") <= num_closest
        )
        for cell, rank, distance in closest.collect():
            cells.closest[cell, rank - 1] = distance
        return cells


@dataclass(frozen=True)
class _Groups:
    """The group assignment of each query cell, and the pruning bounds of each group.

    A data row is replicated to a group if its distance from its own pivot is at least
    ``needed_from[group, cell]``. The slice counts are the dimensions of each group's tile grid.
    """

    of_cell: np.ndarray
    needed_from: np.ndarray
    row_slices: np.ndarray
    column_slices: np.ndarray

    @classmethod
    def of(
        cls,
        pivots: np.ndarray,
        query_cells: _Cells,
        data_cells: _Cells,
        tile_queries: int,
        tile_rows: int,
    ) -> _Groups:
        pivot_distances = np.sqrt(np.maximum(squared_distances(pivots, pivots), 0))
        group_ids = _group_nearby_cells(
            pivot_distances, query_cells.counts, tile_queries
        )
        group_bounds = np.full((group_ids.max() + 1, len(pivots)), np.inf)
        for cell in np.flatnonzero(query_cells.counts):
            bounds = _lower_bounds(
                pivot_distances[cell], query_cells.radii[cell], data_cells.closest
            )
            group_bounds[group_ids[cell]] = np.minimum(
                group_bounds[group_ids[cell]], bounds
            )
        query_counts = np.bincount(group_ids, query_cells.counts).astype(np.int64)
        max_data_rows = (group_bounds <= data_cells.radii) @ data_cells.counts
        return cls(
            group_ids,
            group_bounds,
            -(-query_counts // tile_queries),
            max_data_rows // tile_rows + 1,
        )

    def route_queries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield self._addressed(batch, self.of_cell[batch["cell"].to_numpy()])

    def replicate_data(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            distances = batch["distance"].to_numpy()
            for group_id, bounds in enumerate(self.needed_from):
                if candidates := batch.filter(distances >= bounds[cells]):
                    yield self._addressed(
                        candidates, np.full(len(candidates), group_id)
                    )

    def _addressed(
        self, points: pa.RecordBatch, group_ids: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "id": points["id"],
                "vector": points["vector"],
                "group": group_ids,
                "row_slices": self.row_slices[group_ids],
                "column_slices": self.column_slices[group_ids],
            }
        )


def _group_nearby_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily group the largest unassigned cell with its nearest cells, up to ``capacity``."""
    group_ids = np.zeros(len(counts), np.int64)
    unassigned = np.flatnonzero(counts)
    group_id = 0
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(
                pivot_distances[unassigned[counts[unassigned].argmax()], unassigned],
                kind="stable",
            )
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[unassigned]), capacity, "right")
        )
        group_ids[unassigned[:group_size]] = group_id
        unassigned = unassigned[group_size:]
        group_id = group_id + 1
    return group_ids


def _lower_bounds(
    pivot_distances: np.ndarray, radius: float, closest: np.ndarray
) -> np.ndarray:
    """Return the minimum row-to-pivot distance in each data cell for a query cell's candidates."""
    kth_index = closest.shape[1] - 1
    kth_distance_bound = (
        radius
        + np.partition((pivot_distances[:, None] + closest).ravel(), kth_index)[
            kth_index
        ]
    )
    search_radius = radius + kth_distance_bound + _TOLERANCE
    # Hyperplane pruning: no row lies beyond the bisector between its own pivot and another pivot.
    return np.where(
        pivot_distances / 2 > search_radius, np.inf, pivot_distances - search_radius
    )


def _top_k_rows(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top matches, excluding self-matches. ``data`` must be sorted by id."""
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    query_matrix, data_matrix = (
        to_matrix(side["vector"], width, np.int64) for side in (queries, data)
    )
    # Doubles are fast, and exact as long as every partial sum stays below 2**53.
    max_abs = [
        float(np.abs(side.astype(np.float64)).max(initial=0))
        for side in (query_matrix, data_matrix)
    ]
    exact_dtype = np.float64 if max_abs[0] * max_abs[1] * width < 2**53 else object
    query_matrix, data_matrix = query_matrix.astype(exact_dtype), data_matrix.astype(
        exact_dtype
    )

    results = [np.empty((3, 0), np.int64)]
    num_candidates = min(k + 1, len(data_ids))
    for chunk in (
        chunk_slices(len(query_matrix), len(data_matrix)) if num_candidates else []
    ):
        scores = np.clip(
            query_matrix[chunk] @ data_matrix.T, _LONG.min, _LONG.max
        ).astype(np.int64)
        threshold = np.partition(scores, -num_candidates, axis=1)[
            :, -num_candidates, None
        ]
        above = scores > threshold
        tied = scores == threshold
        max_ties = num_candidates - above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        results.append(
            np.stack([query_ids[chunk][rows], data_ids[columns], scores[rows, columns]])
        )
    matches = np.concatenate(results, axis=1)
    return pa.table(
        dict(zip(("query_id", "id", "score"), matches[:, matches[0] != matches[1]]))
    )
