import random
import re
from collections import Counter

import pytest

from chartlake.llm import jobs
from chartlake.llm.mixing import SourceMix, assign_cyclic_weights
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, write_table


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistributed_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    counts = {
        "hot": 300,
        "": 40,
        "B": 1,
        "a": 14,
        "é": 60,
        "\U0001f600": 25,
        "～": 3,
        None: 30,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [f" {random_text(rng, rng.randint(1, 40))}\n" for _ in sources]
    generated_rows = [
        (i, text, None, source) for i, (text, source) in enumerate(zip(texts, sources))
    ]
    edge_case_rows = [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    return [
        *generated_rows,
        *edge_case_rows,
        (-1, " ", None, "blank"),
        (-2, random_text(rng, 3000), None, "hot"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows, tmp_path_factory) -> SourceMix:
    input_dir = write_table(tmp_path_factory.mktemp("mix"), "documents", rows)
    docs = jobs.read_table(spark, input_dir, "documents")
    return SourceMix.plan(docs, assign_cyclic_weights(docs, (1, 2, 3)))


def test_allocation_matches_target_for_each_source(mix, rows):
    sizes, allocated_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += size(text)
    targets = redistributed_targets(sizes)
    allocation = mix.allocation().collect()

    assert_same_rows(
        [row[:2] for row in allocation], [(row[0], size(row[1])) for row in rows]
    )
    for row in allocation:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        allocated_words[row.source] += row.taken
    assert all(
        abs(allocated_words[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_mixed_document_word_counts_match_allocation(mix, rows):
    actual_words = Counter()
    allocated_words = Counter()
    for row in mix.documents().collect():
        actual_words[row.doc_id] += size(row.text)
        assert any(
            i == row.doc_id and (text or "").startswith(row.text)
            for i, text, *_ in rows
        )
        assert row.key == "extra"
    for row in mix.allocation().collect():
        allocated_words[row.doc_id] += row.taken
    assert actual_words == +allocated_words


def test_query_plans_contain_no_python_udfs(mix):
    for result in (mix.allocation(), mix.documents()):
        assert not re.search(
            "Python|Arrow|Pandas", result._jdf.queryExecution().toString()
        )


def test_mix_is_independent_of_row_order_and_partitioning(
    like_a_cluster, mix, rows, tmp_path
):
    input_dir = write_table(tmp_path, "documents", rows[::-1], files=5)
    assert_same_rows(jobs.source_mix(like_a_cluster, input_dir), mix.allocation())


def test_truncates_duplicate_rows_equally_and_excludes_unweighted_sources(spark):
    rows = [(1, "a b c d", "x")] * 3 + [(2, "e f", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = SourceMix.plan(
        docs, spark.createDataFrame([("x", 1)], "source string, weight int"), share=0.5
    )
    assert_same_rows(
        mix.allocation().select("doc_id", "taken"), [(1, 2)] * 3 + [(2, 0)]
    )
    assert_same_rows(mix.documents().select("text"), [("a b",)] * 3)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.source_mix(spark, write_table(tmp_path, "documents", [])).collect() == []
    )
