import math

import numpy as np
import pytest

from chartlake.llm import jobs
from chartlake.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from chartlake.llm.multi_index import MultiIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import components, write_table


def brute_force(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def test_traverse_yields_all_cells_by_ascending_distance():
    vectors = np.random.default_rng(0).normal(size=(80, 7))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert np.array_equal(
        np.stack(list(index.traverse(vectors)), axis=1), cells_by_distance
    )
    assert np.array_equal(index.cells(vectors), cells_by_distance[:, 0])


def test_recall_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 64))
    vectors = np.concatenate(
        [originals, 3 * (originals + rng.normal(scale=0.38, size=(1500, 64)))]
    )
    labels = np.tile(rng.integers(2, size=1500), 2)
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors, labels), 0.93, IndexSettings(cell_size=8)
    )

    actual_counts = np.array([row.n_links for row in sorted(result.collect())])
    expected_counts = brute_force(vectors, labels).sum(axis=1)
    assert (
        actual_counts <= expected_counts
    ).all() and 1000 < expected_counts.sum() < 2900
    assert actual_counts.sum() >= 0.97 * expected_counts.sum()


def test_dense_cluster_and_chain_match_brute_force_with_small_tiles(like_a_cluster):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=8) + rng.normal(scale=0.02, size=(200, 8))
    chain = np.pad(
        [[math.cos(i / 4), math.sin(i / 4)] for i in range(12)], [(0, 0), (3, 3)]
    )
    vectors = rng.permutation(
        np.concatenate([dense_cluster, dense_cluster[:30], chain, chain[:2]])
    )
    labels = np.zeros(len(vectors), int)
    settings = IndexSettings(target_recall=1, tile_size=32)
    result = find_near_duplicate_vectors(
        make_embeddings_df(like_a_cluster, vectors, labels), 0.93, settings
    )

    adjacency = brute_force(vectors, labels)
    component_ids = list(
        map(min, components(len(vectors), np.argwhere(adjacency).tolist()))
    )
    assert_same_rows(
        result,
        [(i, adjacency[i].sum(), c, i == c) for i, c in enumerate(component_ids)],
    )


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [None, 1.0],
    ]
    unmatched = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 100)]
    unmatched += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0], 2),
        (4, [1.0] * 3, 1),
    ]
    matched = [(7, [1.0, 1.0], 1)] * 2 + [(None, [1.0, 1.0], 1), (8, [3e38, 3e38], 1)]
    result = jobs.similar_vectors(
        spark, write_table(tmp_path, "embeddings", unmatched + matched)
    )
    assert_same_rows(
        result,
        [(i, 0, i, True) for i, _, _ in unmatched]
        + [(i, 3, 7, i == 7) for i, _, _ in matched],
    )


@pytest.mark.parametrize("rows", [[], [(5, [2.0], 0)]], ids=["no rows", "one row"])
def test_handles_empty_or_single_row_input(spark, tmp_path, rows):
    result = jobs.similar_vectors(spark, write_table(tmp_path, "embeddings", rows))
    assert_same_rows(result, [(5, 0, 5, True)] * len(rows))
