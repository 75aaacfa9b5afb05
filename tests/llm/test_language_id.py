import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm import jobs
from chartlake.llm.gru import PADDING, Network
from chartlake.llm.language_id import (
    TrainingSettings,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    random_text,
    read_sample_rows,
    write_table,
)

FAST_TRAINING = TrainingSettings(
    sample_texts=60, steps=40, batch_size=32, unrolled_bytes=32
)


def labelled_rows() -> list[tuple]:
    rng = random.Random(5)
    return [(random_text(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark.createDataFrame(labelled_rows(), "text string, lang string"),
        FAST_TRAINING,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(float) for weights in Network.initial(3, 2, rng))
    )
    windows = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 0] = PADDING

    def compute_loss():
        label_probs = network.probabilities(windows)[:, labels, range(3)]
        return -np.log(label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        delta = rng.normal(scale=1e-6, size=weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents")
    true_labels = {
        i: lang for i, _, lang, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0
    }
    rows = [
        (i, text, "wrong" if i in true_labels else lang) for i, text, lang, *_ in rows
    ]
    result = jobs.document_languages(
        spark, write_table(tmp_path, "documents", rows)
    ).collect()

    assert {row.doc_id for row in result if row.held_out} == set(true_labels)
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert "wrong" not in {row.lang_pred for row in result}
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.95
    )


def test_prediction_uses_all_bytes_of_long_text(model):
    rng = random.Random(6)
    prefix = random_text(rng, 5_000, "aa")
    suffix = random_text(rng, 15_000, "bb")
    (prediction,) = model.predict(pa.array([f"{prefix} {suffix}"])).to_pylist()
    suffix_fraction = len(suffix.encode()) / len(f"{prefix} {suffix}".encode())
    assert prediction == {
        "lang_pred": "bb",
        "score": pytest.approx(suffix_fraction, abs=0.05),
    }


def test_handles_edge_case_texts_and_conflicting_columns(spark, model, tmp_path):
    input_dir = write_table(
        tmp_path, "documents", [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    result = identify_languages(
        jobs.read_table(spark, input_dir, "documents"), model
    ).collect()
    assert len(result) == 2 * len(EDGE_CASE_TEXTS)
    for row in result:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and row.score >= 1 / 3
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_training_ignores_row_order_duplicates_and_unlabelled_rows(spark, model):
    rows = (
        labelled_rows()[::-1]
        + labelled_rows()[:9]
        + [("text", None), (None, "dd"), ("1", "dd")]
    )
    retrained = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), FAST_TRAINING
    )
    assert retrained.languages == model.languages == tuple(SYLLABLES)
    assert all(map(np.array_equal, retrained.network, model.network))


@pytest.mark.parametrize(
    "sample_texts", [300, 8192], ids=["one text each", "room for all"]
)
def test_model_includes_every_labelled_language(spark, sample_texts):
    languages = tuple(f"l{i:03d}" for i in range(300))
    rows = [(f"{lang} text {i}", lang) for lang in languages for i in range(20)]
    labelled_df = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(
        labelled_df, replace(FAST_TRAINING, sample_texts=sample_texts)
    )
    assert model.languages == languages

    texts = pa.array([text for text, _ in rows[::20]])
    scores = model.predict(texts).field("score").to_pylist()
    assert min(scores) >= 1 / len(languages)
    assert scores[-1] == pytest.approx(
        model.predict(texts[-1:])[0]["score"].as_py(), abs=1e-4
    )


def test_rejects_sample_size_below_language_count(spark):
    labelled_df = spark.createDataFrame(labelled_rows(), "text string, lang string")
    with pytest.raises(ValueError, match="cannot serve 3 languages"):
        fit_language_model(labelled_df, replace(FAST_TRAINING, sample_texts=2))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(None, "text", None)], [(None, True, "und", 0.0)]),
        ([(1, "x", "aa")], [(1, False, "aa", 1.0)]),
    ],
    ids=["no rows", "no label", "one language"],
)
def test_handles_empty_or_minimal_training_data(spark, tmp_path, rows, expected):
    input_dir = write_table(tmp_path, "documents", rows)
    assert_same_rows(jobs.document_languages(spark, input_dir), expected)
