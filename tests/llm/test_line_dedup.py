import os.path
import random

import pytest

from chartlake.llm import jobs
from chartlake.llm.line_dedup import delete_repeated_lines
from chartlake.llm.prefix_doubling import build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, write_table


def brute_force(
    rows: list[tuple], min_lines: int = 1, min_chars: int = 200
) -> list[tuple]:
    """Remove repeated line runs that meet either minimum. Distinct texts must not share an id."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0])
    ):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        deleted = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, min(start + 2 * min_lines, len(nonblank_indices))):
                run = tuple(lines[i] for i in nonblank_indices[start : end + 1])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    deleted.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        cleaned[doc_id] = (doc_id, len(deleted), text and cleaned_text)
    return [cleaned[row[0]] for row in rows]


def make_test_rows() -> list[tuple]:
    rng = random.Random(9)
    line_pool = ["a", "b", "c", "", " ", "a\r", "long " * 50, "half " * 25]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "same\n" * 7,
        "\n".join(map(str, range(20_000))),
        "17\n18\nx\n19\n20\n21",
    ]
    rows = list(enumerate(texts, 5000))
    return [*rows, *rows[:20], (None, "1\n2\nmine")]


def test_suffix_and_lcp_arrays_match_naive_sort(like_a_cluster):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [[1] * 11, [0, 1] * 6, [0, 1] * 6, []]
    schema = "sequence long, symbols array<long>"
    sequences_df = like_a_cluster.createDataFrame(enumerate(sequences), schema)

    sorted_suffixes = sorted(
        (seq[i:], n, i) for n, seq in enumerate(sequences) for i in range(len(seq))
    )
    previous_suffixes = [[], *(suffix for suffix, _, _ in sorted_suffixes)]
    assert_same_rows(
        build_suffix_array(sequences_df),
        [
            (n, i, rank, len(os.path.commonprefix([suffix, previous_suffixes[rank]])))
            for rank, (suffix, n, i) in enumerate(sorted_suffixes)
        ],
    )


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents") + make_test_rows()
    result = jobs.repeated_lines(spark, write_table(tmp_path, "documents", rows))
    assert_same_rows(result.select("doc_id", "n_removed", "text"), brute_force(rows))


def test_keeps_only_first_occurrence_of_frequent_short_line(spark, tmp_path):
    rows = [(i, f"before {i}\nShare this page\nafter {i}") for i in range(300)]
    result = jobs.repeated_lines(spark, write_table(tmp_path, "documents", rows))
    deduped_rows = [(i, 1, f"before {i}\nafter {i}") for i in range(1, 300)]
    assert_same_rows(
        result.select("doc_id", "n_removed", "text"),
        [(0, 0, rows[0][1]), *deduped_rows],
    )


def test_custom_min_lines_matches_brute_force(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents") + make_test_rows()
    docs = jobs.read_table(spark, write_table(tmp_path, "documents", rows), "documents")
    expected = [(doc_id, text) for doc_id, _, text in brute_force(rows, min_lines=2)]
    assert_same_rows(
        delete_repeated_lines(docs, min_lines=2).select("doc_id", "text"), expected
    )


def test_deletes_maximal_runs_and_preserves_other_columns(spark, tmp_path):
    rows = [(2, "new\na\nb\n\nc\nd\nmine\nb\nc\nend"), (1, "a\nb\nc\nd")]
    docs = jobs.read_table(spark, write_table(tmp_path, "documents", rows), "documents")
    result = delete_repeated_lines(docs, min_lines=3)
    assert result.columns == [*docs.columns, "deleted_runs"]
    assert_same_rows(
        result.select("text", "deleted_runs", "lines").collect(),
        [("new\nmine\nb\nc\nend", [(1, 5)], "extra"), (rows[1][1], [], "extra")],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.repeated_lines(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError):
        delete_repeated_lines(
            spark.createDataFrame([], "doc_id long, text string"), min_lines=0
        )
