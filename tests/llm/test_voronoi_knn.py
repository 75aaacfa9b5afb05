import math

import numpy as np
import pytest

from chartlake.llm import jobs
from chartlake.llm.voronoi_knn import VoronoiJoin, top_inner_products
from tests.compare import assert_same_rows
from tests.llm.corpus import read_sample_rows, write_table

POINT_SCHEMA = "id long, vector array<long>"


def brute_force(queries: dict, data: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            i: math.sumprod(query[: len(v)], v[: len(query)]) for i, v in data.items()
        }
        scores = {
            i: min(max(s, -(2**63)), 2**63 - 1)
            for i, s in scores.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return rows


def expected_neighbours(rows: list[tuple]) -> list[tuple]:
    data = {}
    for i, vector, *_ in rows:
        if None not in (i, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            quantized = [math.floor(256 * float(np.float32(x))) for x in vector]
            data[i] = max(data.get(i, []), quantized)
    return brute_force({i: v for i, v in data.items() if i % 50 == 0}, data, 5)


def test_sample_with_edge_cases_matches_brute_force(
    like_a_cluster, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir, "embeddings")
    rows += [(1000 + i, rows[0][1]) for i in range(60)] + rows[:3]
    rows += [(2000, None), (2050, [math.nan]), (2001, [math.inf]), (2100, [1.0, None])]
    rows += [
        (2150, [0.0] * 64),
        (2200, []),
        (-50, [-3.0, 2.0]),
        (None, [9.0]),
        (7, [5.0] * 70),
    ]
    result = jobs.nearest_vectors(
        like_a_cluster, write_table(tmp_path, "embeddings", rows)
    )
    assert_same_rows(result, expected_neighbours(rows))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0])],
        [(0, [1e9, 3.0]), (50, [1e9, -1.0]), (2, [-1e9, 1.0]), (3, [1e3, 0.5])],
    ],
    ids=["empty", "no query", "few and huge"],
)
def test_small_tables_match_brute_force(spark, tmp_path, rows):
    result = jobs.nearest_vectors(spark, write_table(tmp_path, "embeddings", rows))
    assert_same_rows(result, expected_neighbours(rows))


def test_bounds_prune_clustered_data_without_losing_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = centres[rng.integers(12, size=1500)] + rng.normal(scale=4, size=(1500, 6))
    points = dict(enumerate(vectors.astype(int).tolist()))
    query_points = {i: points[i] for i in range(0, 1500, 10)}
    queries, data = (
        spark.createDataFrame(list(p.items()), POINT_SCHEMA)
        for p in (query_points, points)
    )

    options = {"max_pivots": 64, "tile_queries": 6, "tile_rows": 100}
    assert_same_rows(
        top_inner_products(queries, data, 3, **options),
        brute_force(query_points, points, 3),
    )
    replica_counts = (
        VoronoiJoin.prepare(queries, data, 3, **options)
        .replicas.groupBy("group")
        .count()
    )
    assert np.mean([row["count"] for row in replica_counts.collect()]) < len(points) / 2
