"""Batch tokenization that splits texts into pieces and encodes each distinct piece once.

Common pre-tokenizer patterns never let a token span a word and the whitespace or punctuation after
it. Splitting at those boundaries yields a small set of repeated pieces, which can be deduplicated.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from chartlake.llm.arrays import binary_array, get_binary_buffers, lengths_to_offsets

_PUNCTUATION = b".,;:!?"
_MAX_CACHE_BYTES = 32 << 20

# Normalizer and pre-tokenizer steps that are known to process pieces independently.
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def sanitize_text(text_col: str) -> Column:
    """Prepare text for tokenization: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids as little-endian unsigned 32-bit integers."""
    ids = id_lists.values.to_numpy().astype("<u4")
    return binary_array(ids, id_lists.offsets.to_numpy()).cast(pa.binary())


def supports_piecewise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding pieces separately gives the same tokens as encoding the whole text."""
    spec = json.loads(tokenizer_json)
    pre_tokenizers = _steps(spec["pre_tokenizer"], "pretokenizers")
    other_steps = [step for step in pre_tokenizers if step != _WORD_SPLIT]
    return (
        all(
            step in _SAFE_NORMALIZERS
            for step in _steps(spec["normalizer"], "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in other_steps
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and all(map(_stays_in_one_piece, spec["added_tokens"]))
    )


def _steps(step: dict | None, children_key: str) -> list[dict]:
    return [] if step is None else step.get(children_key, [step])


def _stays_in_one_piece(added_token: dict) -> bool:
    depends_on_context = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    return (
        not depends_on_context
        and len(
            _find_piece_boundaries(
                *get_binary_buffers(pa.array([added_token["content"]]))
            )
        )
        <= 2
    )


class PieceEncoder:
    """Encodes batches of texts, with a bounded cache of encoded pieces shared across batches.

    ``encode_pieces`` takes strings and returns their concatenated token ids and per-string token
    counts. If ``cut`` is false, each text is treated as a single piece.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        cut: bool,
    ):
        self._encode_pieces = encode_pieces
        self._cut = cut
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = get_binary_buffers(texts)
        boundaries = (
            _find_piece_boundaries(data, offsets) if self._cut else np.unique(offsets)
        )
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays(
            [self._pieces, binary_array(data, boundaries)]
        ).dictionary_encode()

        new_pieces = encoded.dictionary[n_cached:].cast(pa.large_string()).to_pylist()
        ids, counts = self._encode_pieces(new_pieces)
        new_ids = binary_array(ids.astype(np.int32), lengths_to_offsets(counts))
        self._pieces, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        id_bytes, piece_offsets = get_binary_buffers(
            self._ids.take(encoded.indices[n_cached:])
        )
        return (
            id_bytes.view(np.int32),
            piece_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _forget(self) -> None:
        self._pieces = self._ids = pa.array([], pa.large_binary())


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, space after a word, and punctuation after a letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 4, bool)
    is_punctuation = np.logical_or.reduce([next_bytes == mark for mark in _PUNCTUATION])
    follows_letter = (prev_bytes | 32) - ord("a") < 26
    is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    is_boundary[1 : len(data)] = (
        is_space & (prev_bytes > ord(" ")) | is_punctuation & follows_letter
    )
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes; a run of it must not be split.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero(data - 0xE1 < 3) + 3] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
