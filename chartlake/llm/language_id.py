"""Language identification with a byte-level bidirectional recurrent network.

The network classifies every byte, and document probabilities are the mean over all bytes. Texts
are split into consecutive windows, each with a fresh hidden state, so about a thousand windows are
batched into each matrix multiplication and a long text needs no more memory than a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from chartlake.llm.arrays import (
    get_binary_buffers,
    to_contiguous_array,
    parent_indices,
    concat_ranges,
)
from chartlake.llm.frames import limit_arrow_batch_size, store, unique_column_name
from chartlake.llm.gru import Adam, Network, cut_windows

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1024
_SCORES_PER_BATCH = 1 << 23
_SAMPLING_RANGE = 1 << 62


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling settings and hyperparameters for training.

    The sample has at most ``sample_texts`` distinct texts, stratified evenly across the labelled
    languages, with at least one per language. Texts are sampled by hash, and each contributes one
    excerpt of ``excerpt_bytes`` at a hash-derived offset. Only excerpts are collected to the driver.
    """

    sample_texts: int = 8192
    excerpt_bytes: int = 1024
    hidden_units: int = 16
    steps: int = 200
    batch_size: int = 96
    unrolled_bytes: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: tuple[str, ...]
    network: Network

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text, with its probability."""
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        valid_mask = has_letter.to_numpy(zero_copy_only=False)
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            probs[valid_mask, 1:] = self._pool(
                *get_binary_buffers(texts.filter(has_letter))
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        score = probs.max(axis=1).round(5)
        return pa.StructArray.from_arrays([predictions, score], ["lang_pred", "score"])

    def _pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sizes = np.diff(offsets)
        window_counts = -(-sizes // _WINDOW_BYTES)
        text_ids = parent_indices(window_counts)
        starts = offsets[text_ids] + concat_ranges(0, window_counts) * _WINDOW_BYTES
        prob_sums = np.zeros((len(sizes), len(self.languages)))
        # Every byte gets a score per language, so shrink the batch when there are many languages.
        max_windows = _SCORES_PER_BATCH // (_WINDOW_BYTES * len(self.languages))
        batch_size = max(1, min(_WINDOWS_PER_BATCH, max_windows))
        for batch_start in range(0, len(text_ids), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows = cut_windows(
                data, starts[batch], offsets[text_ids[batch] + 1], _WINDOW_BYTES
            )
            np.add.at(
                prob_sums,
                text_ids[batch],
                self.network.probabilities(windows).sum(axis=0).T,
            )
        return prob_sums / sizes[:, None]


def fit_language_model(
    labelled: DataFrame, training: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    The model is independent of row order, partitioning and duplicates. Raises ``ValueError`` if
    there are more languages than ``training.sample_texts``, since each needs a text in the sample.
    """
    sample = _sample_excerpts(labelled, training)
    encoded = to_contiguous_array(sample["lang"]).dictionary_encode()
    languages = tuple(encoded.dictionary.to_pylist())
    labels = encoded.indices.to_numpy()
    data, offsets = get_binary_buffers(sample["excerpt"])
    max_starts = np.maximum(offsets[:-1], offsets[1:] - training.unrolled_bytes)

    rng = np.random.default_rng(training.seed)
    network = Network.initial(training.hidden_units, len(languages), rng)
    optimiser = Adam(network)
    for step in range(training.steps if len(languages) > 1 else 0):
        rows = rng.integers(len(labels), size=training.batch_size)
        starts = rng.integers(offsets[rows], max_starts[rows], endpoint=True)
        windows = cut_windows(data, starts, offsets[rows + 1], training.unrolled_bytes)
        learning_rate = training.learning_rate * min(1, 2 * (1 - step / training.steps))
        optimiser.step(network.gradients(windows, labels[rows]), learning_rate)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties between languages are broken by code point order. Existing ``lang_pred`` and
    ``score`` columns are overwritten; all others are preserved.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    limit_arrow_batch_size(docs.sparkSession)
    temp_col = unique_column_name(docs)
    # Mark the UDF nondeterministic, or the optimiser would rerun it in each filter on its result.
    prediction = predict_language.asNondeterministic()(col("text").cast("string"))
    columns = {name: col(temp_col)[name] for name in ("lang_pred", "score")}
    return docs.withColumn(temp_col, prediction).withColumns(columns).drop(temp_col)


def _sample_excerpts(labelled: DataFrame, training: TrainingSettings) -> pa.Table:
    """Collect a stratified training sample of (``lang``, ``excerpt``), sorted by language."""
    texts = labelled.where(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        col("lang").cast("string"),
        col("text").cast("binary"),
        pmod(xxhash64(lit(training.seed), "text"), lit(_SAMPLING_RANGE)).alias("draw"),
    )
    aggs = approx_count_distinct("draw").alias("texts"), F.min("draw").alias(
        "first_draw"
    )
    language_stats = store(texts.groupBy("lang").agg(*aggs))
    n_languages = language_stats.count()
    if n_languages > training.sample_texts:
        raise ValueError(
            f"a sample of {training.sample_texts} texts cannot serve {n_languages} languages; "
            "raise sample_texts"
        )
    quota = training.sample_texts // max(1, n_languages)

    max_offset = greatest(length("text") - training.excerpt_bytes, lit(0))
    start = (col("draw") % (max_offset + 1) + 1).cast("int")
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    # Downsample to about twice the quota so a frequent language does not skew one task. A small
    # quota could drop all of a language's texts by chance, so always keep the lowest hash.
    is_sampled = col("draw") / _SAMPLING_RANGE < 2 * quota / col("texts")
    return (
        texts.join(broadcast(language_stats), "lang")
        .where(is_sampled | (col("draw") == col("first_draw")))
        .select(
            "lang",
            "draw",
            substring("text", start, training.excerpt_bytes).alias("excerpt"),
        )
        .distinct()
        .withColumn("place", row_number)
        .where(col("place") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
