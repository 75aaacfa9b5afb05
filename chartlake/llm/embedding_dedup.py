"""Near-duplicate vector detection using an inverted multi-index and exact cosine verification.

Each distinct vector is indexed in one home cell and queries its nearest cells. It only queries
cells with an id at least that of its home cell, so each pair is counted at most once. Cells are
processed in tiles, which return link counts and a spanning forest instead of individual pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    size,
    xxhash64,
    zeroifnull,
)

from chartlake.llm.arrays import list_array, lengths_to_offsets, connected_components
from chartlake.llm.frames import (
    TILE,
    limit_arrow_batch_size,
    component_minimums,
    fingerprint,
    store,
    materialize_with_row_ids,
    assign_tiles,
)
from chartlake.llm.multi_index import MultiIndex
from chartlake.llm.vectors import (
    sample_by_hash,
    chunk_slices,
    is_finite,
    to_matrix,
    normalize_rows,
)
from chartlake.operators.skew import salted_join

_MIN_CENTROIDS = 4
_SAMPLE_PER_CENTROID = 16


@dataclass(frozen=True)
class IndexSettings:
    """Training and search parameters for the index.

    The codebooks are fitted on at most ``sample_size`` vectors and sized so that the largest label
    has about ``cell_size`` vectors per cell. ``probes`` sampled vectors are compared with all rows
    by brute force. The number of cells to search is calibrated to reach ``target_recall``, both for
    the probes' true neighbours and for synthetic neighbours exactly at the threshold.
    """

    target_recall: float = 0.99
    sample_size: int = 16384
    probes: int = 1024
    cell_size: int = 128
    tile_size: int = 1024


def find_near_duplicate_vectors(
    df: DataFrame, threshold: float, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
    smallest id in its component) and ``kept`` (whether the two ids match). Pairs below the
    threshold are never linked, and identical vectors always are.

    A row is never linked if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are not compared. Duplicate rows count as
    separate vectors. A row with a null id is linked normally but never kept. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit_arrow_batch_size(df.sparkSession)
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    )
    keyed_df = df.select(
        "vec_id",
        vector.alias("vector"),
        is_valid.alias("usable"),
        xxhash64("label", size(vector)).alias("group"),
        fingerprint(is_valid, "label", vector).alias("content"),
    )
    vectors_df = materialize_with_row_ids(
        keyed_df.where("usable")
        .groupBy("content", "group", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "node",
    )

    links_df = store(_search(vectors_df, threshold, settings))
    summary_df = (
        vectors_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(component_minimums(links_df, vectors_df, col("first_id")), "node", "left")
        .select(
            "content",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("minimum", "first_id").alias("component_id"),
        )
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    members_df = store(keyed_df.select("vec_id", "content"))
    return salted_join(members_df, summary_df, ["content"], "vec_id", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _search(
    vectors_df: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return (``node``, ``links``, ``root``) for each linked node in each tile."""
    schema = "node long, links long, root long"
    groups_df = vectors_df.groupBy("group", size("vector").alias("width")).count()
    n_vectors, max_group_size, dim = groups_df.agg(
        F.sum("count"), F.max("count"), F.max("width")
    ).first()
    if not n_vectors:
        return vectors_df.sparkSession.createDataFrame([], schema)

    sample = sample_by_hash(vectors_df, col("content"), n_vectors, settings.sample_size)
    n_centroids = min(
        ceil(sqrt(max_group_size / settings.cell_size)),
        len(sample) // _SAMPLE_PER_CENTROID,
    )
    index = MultiIndex.fit(
        _to_unit_vectors(sample, dim), max(_MIN_CENTROIDS, n_centroids)
    )
    probes = sample.slice(0, settings.probes)
    calibration_pairs = (
        _find_exact_neighbour_cells(vectors_df, probes, index, threshold, dim),
        _simulate_threshold_neighbours(_to_unit_vectors(probes, dim), index, threshold),
    )
    n_cells = max(
        index.visits_for_recall(*pair, settings.target_recall)
        for pair in calibration_pairs
    )

    def link_tile(queries: pa.Table, indexed: pa.Table) -> pa.Table:
        return _link_tile_vectors(queries, indexed, threshold, dim)

    assigned_df = store(_assign_cells(vectors_df, index, n_cells, dim))
    query_tiles, indexed_tiles = (
        side.groupBy("group", "cell", *TILE)
        for side in _partition_into_tiles(assigned_df, settings.tile_size)
    )
    return query_tiles.cogroup(indexed_tiles).applyInArrow(link_tile, schema)


def _to_unit_vectors(batch: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return normalize_rows(to_matrix(batch["vector"], dim))


def _find_exact_neighbour_cells(
    vectors_df: DataFrame,
    probes: pa.Table,
    index: MultiIndex,
    threshold: float,
    dim: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return probe vectors paired with the cells of their neighbours, found by brute force."""
    probe_vectors = _to_unit_vectors(probes, dim)
    probe_groups = probes["group"].to_numpy()
    probe_nodes = probes["node"].to_numpy()

    def match_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in chunk_slices(len(batch), len(probe_vectors))
            ):
                candidates = _to_unit_vectors(sub_batch, dim)
                row_idx, probe_idx = np.nonzero(
                    candidates @ probe_vectors.T >= threshold
                )
                mask = sub_batch["group"].to_numpy()[row_idx] == probe_groups[probe_idx]
                mask &= sub_batch["node"].to_numpy()[row_idx] != probe_nodes[probe_idx]
                matches = np.stack(
                    [probe_idx[mask], index.cells(candidates)[row_idx[mask]]]
                )
                yield pa.record_batch(
                    list(np.unique(matches, axis=1)), ["probe", "cell"]
                )

    cells_df = vectors_df.select("node", "group", "vector").mapInArrow(
        match_probes, "probe long, cell long"
    )
    # Calibration needs only a sample of these pairs, however many cells contain neighbours.
    sample = (
        cells_df.distinct()
        .orderBy(xxhash64("probe", "cell"))
        .limit(4 * len(probes))
        .toArrow()
    )
    return probe_vectors[sample["probe"].to_numpy()], sample["cell"].to_numpy()


def _simulate_threshold_neighbours(
    vectors: np.ndarray, index: MultiIndex, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector and its cell after rotating it towards another to cosine ``threshold``."""
    targets = np.roll(vectors, 1, axis=0)
    orthogonal = normalize_rows(
        targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
    )
    return vectors, index.cells(
        threshold * vectors + sqrt(1 - threshold**2) * orthogonal
    )


def _assign_cells(
    vectors_df: DataFrame, index: MultiIndex, n_cells: int, dim: int
) -> DataFrame:
    """Add each vector's ``home`` cell and its nearest ``cells`` with an id of at least ``home``."""

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(len(batch), 8 * len(index.first) + n_cells):
                traversal = islice(
                    index.traverse(_to_unit_vectors(batch[chunk], dim)), n_cells
                )
                cells = np.stack(list(traversal), axis=1)
                should_query = cells >= cells[:, :1]
                cell_lists = list_array(
                    cells[should_query], lengths_to_offsets(should_query.sum(axis=1))
                )
                yield batch[chunk].append_column("home", cells[:, 0]).append_column(
                    "cells", cell_lists
                )

    vectors_df = vectors_df.select("node", "group", "copies", "vector")
    new_columns = {
        "home": lit(None).cast("long"),
        "cells": lit(None).cast("array<long>"),
    }
    return vectors_df.mapInArrow(
        append_cells, vectors_df.withColumns(new_columns).schema
    )


def _partition_into_tiles(
    assigned_df: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Partition the query vectors and indexed vectors of each non-empty cell into tiles."""
    queries_df = assigned_df.withColumn("cell", explode("cells")).drop("cells")
    is_home_cell = col("cell") == col("home")
    grids_df = store(
        queries_df.groupBy("group", "cell")
        .agg(
            F.ceil(count("*") / tile_size).alias("row_slices"),
            F.ceil(count_if(is_home_cell) / tile_size).alias("column_slices"),
        )
        .where(col("column_slices") > 0)
    )
    indexed_df = assigned_df.withColumn("cell", col("home")).drop("cells")
    sides = (
        side.join(grids_df, ["group", "cell"]) for side in (queries_df, indexed_df)
    )
    return assign_tiles(*(side.toDF(*side.columns) for side in sides), "node")


def _link_tile_vectors(
    queries: pa.Table, indexed: pa.Table, threshold: float, dim: int
) -> pa.Table:
    """Verify one tile's pairs. A pair sharing a home cell is counted from the smaller node id."""
    query_nodes = queries["node"].to_numpy()
    indexed_nodes = indexed["node"].to_numpy()
    is_cross_cell = queries["home"].to_numpy() != queries["cell"].to_numpy()
    adjacency = (
        _to_unit_vectors(queries, dim) @ _to_unit_vectors(indexed, dim).T >= threshold
    )
    adjacency &= is_cross_cell[:, None] | (query_nodes[:, None] < indexed_nodes)

    nodes, node_idx = np.unique(
        np.concatenate([query_nodes, indexed_nodes]), return_inverse=True
    )
    neighbour_counts = [
        adjacency @ indexed["copies"].to_numpy(),
        queries["copies"].to_numpy() @ adjacency,
    ]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, node_idx, np.concatenate(neighbour_counts))
    row_idx, col_idx = np.nonzero(adjacency)
    roots = connected_components(
        node_idx[row_idx], node_idx[len(query_nodes) + col_idx], len(nodes)
    )
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )
