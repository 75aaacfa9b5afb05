import random

import corpus_pipeline
from chartlake.llm import jobs
from chartlake.llm.frames import store
from tests.compare import assert_same_rows
from tests.llm.corpus import SYLLABLES, random_text, write_table
from tests.llm.test_bpe import reference_token_ids
from tests.llm.test_mixing import size


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    clean_rows = [
        (
            i,
            "\n".join(random_text(rng, 30, lang) for _ in range(4)),
            lang,
            "big" if i % 4 else None,
        )
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    invalid_rows = [(100, None, "aa", "big"), (101, "123 456", None, "big")]
    exact_dup = (200, *clean_rows[0][1:])
    partial_dup = (201, f"{clean_rows[3][1]}\n{random_text(rng, 9)}", None, "big")
    near_dup = (300, clean_rows[1][1].replace("\n", " ") + " extra", "bb", "big")
    rows = [*clean_rows, *invalid_rows, exact_dup, partial_dup, near_dup, clean_rows[5]]
    input_dir = write_table(tmp_path, "documents", rows)

    docs = jobs.read_table(spark, input_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, input_dir))
        results.append(docs.collect())
    lang_filtered, line_deduped, doc_deduped, mixed, encoded = results

    assert {tuple(result[0].asDict()) for result in results[:-1]} == {
        corpus_pipeline.COLUMNS
    }
    assert sorted(row.doc_id for row in lang_filtered) == sorted(
        [*range(60), 5, 200, 201, 300]
    )
    expected_docs = [row[:2] for row in clean_rows] + [
        (201, partial_dup[1].rpartition("\n")[2])
    ]
    assert_same_rows(
        [row[:2] for row in line_deduped],
        [*expected_docs, clean_rows[5][:2], near_dup[:2]],
    )
    assert_same_rows([row[:2] for row in doc_deduped], expected_docs)

    total_words = sum(size(row.text) for row in doc_deduped)
    for source, share in (("big", 1 / 3), (None, 2 / 3)):
        assert sum(size(row.text) for row in mixed if row.source == source) == round(
            share * total_words
        )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in encoded],
        [
            (row.doc_id, reference_token_ids(jobs.WORD_TOKENIZER, row.text))
            for row in mixed
        ],
    )


def test_removes_single_short_duplicate_line_from_later_documents(spark, tmp_path):
    rows = [
        (1, "one\nShare this page"),
        (2, "two\nShare this page\nend"),
        (3, "Share this page"),
    ]
    input_dir = write_table(tmp_path, "documents", rows)
    docs = jobs.read_table(spark, input_dir, "documents")
    result = corpus_pipeline.drop_repeated_lines(spark, docs, input_dir)
    assert_same_rows(result.select("doc_id", "text"), [rows[0], (2, "two\nend")])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
