import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm import jobs
from chartlake.llm.arrays import lengths_to_offsets, mix64
from chartlake.llm.jaccard_join import JaccardJoin
from chartlake.llm.partition_signatures import Bands, Partitions
from chartlake.llm.shingles import Sets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    read_sample_rows,
    words,
    write_table,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components(len(rows), edges)
    ]
    return [
        (row[0], len(shingle_set), component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = [f"new{rng.random()}"]
    return edited


def make_test_rows() -> list[tuple]:
    """Build variants straddling the threshold and band limits, a transitive chain and edge cases."""
    rng, texts = random.Random(8), []
    for length in [*range(5, 40), 60, 90, 140, 300, 20_000]:
        original = words(rng, length)
        min_match_length = 4 + -(-4 * (length - 4) // 5)
        texts += [
            original,
            original[:min_match_length],
            original[1 - min_match_length :],
        ]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 1 + length // 35))
            for _ in range(3)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1][:100], 2))
    rows = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One\ttwo",
        "one  TWO ",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(2000, 9000), len(rows)), rows))
    return [
        *rows,
        rows[0],
        (None, rows[7][1]),
        (None, "all alone"),
        (rows[1][0], "another text"),
    ]


def test_job_matches_brute_force(like_a_cluster, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents") + make_test_rows()
    result = jobs.similar_documents(
        like_a_cluster, write_table(tmp_path, "documents", rows)
    )
    assert_same_rows(result, brute_force(rows))


def test_verified_pair_count_is_linear_for_large_near_duplicate_cluster(spark):
    rng = random.Random(9)
    original = words(rng, 150)
    rows = [(i, " ".join(apply_random_edits(rng, original, 1))) for i in range(600)]
    rows += [(0, rows[0][1]), (700, "short"), (701, None), (701, None), (702, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    join = JaccardJoin.of(docs, block_bytes=50_000)

    assert join.verified.count() < 8 * 600
    assert_same_rows(join.survivors(), [rows[0], *rows[-4:]])
    for edge in join.links().collect():
        a = shingles(rows[edge.doc_id][1])
        b = shingles(rows[edge.other_id][1])
        assert (edge.intersection, edge.union) == (len(a & b), len(a | b))


def test_dense_cluster_near_threshold_is_exact_without_verifying_all_pairs(spark):
    rng = random.Random(10)
    texts = [words(rng, 120)]
    for _ in range(500):
        source = texts[0] if rng.random() < 0.7 else rng.choice(texts)
        texts.append(
            apply_random_edits(
                rng, source[: rng.choice([None, None, None, -12])], rng.randint(1, 5)
            )
        )
    rows = list(enumerate(map(" ".join, texts)))
    join = JaccardJoin.of(
        spark.createDataFrame(rows, "doc_id long, text string"), crowded_length=0
    )

    assert_same_rows(join.components(), brute_force(rows))
    assert join.verified.count() < 20 * len(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_or_empty_texts(spark, tmp_path, rows):
    result = jobs.similar_documents(spark, write_table(tmp_path, "documents", rows))
    assert_same_rows(result, brute_force(rows))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.sampled_from([30, 80, 95, 100]),
    st.randoms(use_true_random=True),
)
def test_pair_at_threshold_shares_signature_for_any_allocation(
    union_size, threshold_pct, rng
):
    n_shared = -(-union_size * threshold_pct // 100)
    n_extra = rng.randint(0, (union_size - n_shared) // 2)
    tokens = mix64(np.arange(union_size) + rng.randrange(1, 10**9))
    smaller = tokens[: n_shared + n_extra]
    larger = np.delete(tokens, range(n_shared, n_shared + n_extra))
    sizes = np.array([len(smaller), len(larger)])
    bands = Bands(threshold_pct)
    small_band, large_band = bands.home(sizes)
    assert (
        large_band == small_band
        or large_band == small_band + 1
        and bands.is_guest(sizes)[0]
    )

    sets = Sets(np.concatenate([smaller, larger]), lengths_to_offsets(sizes))
    partitions = Partitions.of(
        sets, np.arange(2), np.array([large_band, large_band]), bands
    )
    key_counts = Counter(partitions.wholes.tolist()), Counter(
        partitions.shortened.tolist()
    )
    background_counts = defaultdict(
        lambda: [rng.choice([0, 0, 5, 50]), rng.choice([0, 0, 3])]
    )

    def count_postings(keys):
        return np.array(
            [
                np.add([counts[k] for counts in key_counts], background_counts[k])
                for k in keys.tolist()
            ]
        )

    entries = partitions.entries(np.array([0, bands.credits(sizes)[1]]), count_postings)
    indexed_keys = entries.keys[entries.is_listed & (entries.parts == 0)]
    assert set(indexed_keys) & set(entries.keys[entries.is_probe])
