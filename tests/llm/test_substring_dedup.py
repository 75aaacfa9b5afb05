import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm import jobs
from chartlake.llm.difference_cover import COVER, PERIOD, SuffixSorter
from chartlake.llm.substring_dedup import remove_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, read_sample_rows, write_table

PATTERNS = st.sampled_from([b"\0", b"a", b"ab", b"\xff\0b"])


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    docs = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in docs:
        dup_mask = [False] * len(data)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                dup_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), dup_mask.__getitem__)
            if is_dup
        ]
        cleaned = bytes(byte for byte, is_dup in zip(data, dup_mask) if not is_dup)
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append((doc_id, len(data), spans, cleaned))
    return results


def make_test_rows() -> list[tuple]:
    rng = random.Random(4)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 15_000)
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, rng.randrange(9))}"
        for _ in range(40)
    ]
    texts += [
        passage[:49],
        passage[:50],
        passage[:25],
        passage[25:50],
        "ab" * 400,
        "ba" * 90,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[9:70_000] + "!" + long_text[70_000:],
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    dup_text = random_text(rng, 30)
    return [
        *rows,
        (None, passage),
        (600, dup_text),
        (600, dup_text),
        (600, dup_text + "."),
        (601, dup_text[:90]),
    ]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(PATTERNS, st.integers(1, 70)), max_size=6), st.integers(5, 300)
)
def test_sorted_buckets_concatenate_to_suffix_array(repeats, bucket_size):
    text = b"".join(pattern * count for pattern, count in repeats)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.sorted_buckets(np.arange(len(text)), bucket_size))
    assert all(len(bucket) <= bucket_size for bucket in buckets)
    suffix_array = [suffix for bucket in buckets for suffix in bucket]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize(("length", "hot_segments"), [(50, 5), (7, 1000)])
def test_matches_brute_force_with_small_blocks_and_hot_anchors(
    like_a_cluster, length, hot_segments
):
    docs = like_a_cluster.createDataFrame(make_test_rows(), "doc_id long, text string")
    result = remove_repeated_substrings(docs, length, 20_000, 2000, hot_segments)
    assert_same_rows(result, brute_force(make_test_rows(), length))


def test_job_matches_brute_force_and_shuffles_text_once(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents") + make_test_rows()
    result = jobs.repeated_substrings(spark, write_table(tmp_path, "documents", rows))
    assert_same_rows(
        result,
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(cleaned),
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
            for doc_id, n_bytes, spans, cleaned in brute_force(rows, 50)
        ],
    )
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_handles_empty_input_or_empty_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert_same_rows(remove_repeated_substrings(docs), brute_force(rows, 50))
