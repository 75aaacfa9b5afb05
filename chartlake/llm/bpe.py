"""Byte-pair encoding and decoding with a vocabulary in the ``tokenizers`` JSON format.

That library is only used to normalise and pre-tokenize each distinct piece of text, so that its
Unicode tables apply. ``pair_index`` applies the merges to all new words in a batch at once.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from chartlake.llm.arrays import list_array, lengths_to_offsets
from chartlake.llm.frames import limit_arrow_batch_size, unique_column_name
from chartlake.llm.pair_index import MergeRules, merge_words
from chartlake.llm.pieces import (
    PieceEncoder,
    supports_piecewise_encoding,
    pack_token_ids,
    sanitize_text,
)

_UNKNOWN = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are not applied. Null or empty text yields an empty array, and added
    tokens in the text map to their ids. Rows are encoded independently and other columns are
    preserved; an existing ``output_col`` is overwritten.
    """
    ids = _encode_column(
        df, text_col, tokenizer_path, "array<int>", lambda id_lists: id_lists
    )
    return df.withColumn(output_col, ids)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Decode arrays of token ids, matching ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    If the tokenizer file defines no decoder, tokens are joined by spaces. Null and unknown ids are
    skipped, and a null array yields an empty string.
    """
    decoder = _Decoder(tokenizer_path)

    @arrow_udf("string")
    def bpe_text(id_lists: pa.Array) -> pa.Array:
        return decoder.texts(id_lists)

    return bpe_text(ids)


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Encode and then decode in a single Python worker, which halves memory use per task.

    Adds or overwrites ``token_ids``, ``packed_ids`` (the ids as little-endian 32-bit integers) and
    ``decoded`` (the decoded text).
    """
    decoder = _Decoder(tokenizer_path)
    names = ["token_ids", "packed_ids", "decoded"]

    def pack_and_decode(id_lists: pa.ListArray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [id_lists, pack_token_ids(id_lists), decoder.texts(id_lists)], names
        )

    temp_col = unique_column_name(df)
    schema = "token_ids array<int>, packed_ids binary, decoded string"
    df = df.withColumn(
        temp_col, _encode_column(df, text_col, tokenizer_path, schema, pack_and_decode)
    )
    return df.withColumns({name: col(temp_col)[name] for name in names}).drop(temp_col)


def _encode_column(
    df: DataFrame,
    text_col: str,
    tokenizer_path: str,
    return_type: str,
    postprocess: Callable[[pa.ListArray], pa.Array],
) -> Column:
    """Return a column that encodes ``text_col`` and applies ``postprocess`` to each batch of ids."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    model = _Model(json.loads(tokenizer_json))
    is_piecewise = supports_piecewise_encoding(tokenizer_json)

    @arrow_udf(return_type)
    def bpe_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model.encode_pieces, is_piecewise)
        for texts in batches:
            yield postprocess(list_array(*encoder(texts)))

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so the optimiser does not rerun it for each use of the result.
    return bpe_ids.asNondeterministic()(sanitize_text(text_col))


class _Model:
    """The parts of a tokenizer definition that a task needs for encoding."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        vocabulary = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._rules = MergeRules(np.array(rules))
        self._inner_ids = _build_character_lookup(vocabulary, "")
        self._final_ids = _build_character_lookup(
            vocabulary, model.get("end_of_word_suffix") or ""
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        empty_vocab_spec = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count of each piece."""
        words, piece_offsets, added_ids = self._split(pieces)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids.take(code_points, mode="clip")
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._final_ids.take(code_points[word_ends], mode="clip")
        symbols[offsets[list(added_ids)]] = list(added_ids.values())

        is_known = symbols != _UNKNOWN
        ids, counts = merge_words(
            symbols[is_known],
            np.diff(lengths_to_offsets(is_known)[offsets]),
            self._rules,
        )
        return ids, np.diff(lengths_to_offsets(counts)[piece_offsets])

    def _split(self, pieces: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Return all words, each piece's offset into them, and added token ids by word index.

        Each added token appears in the word list as a single placeholder character.
        """
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        words, piece_offsets, added_ids = [], [0], {}
        for piece in pieces:
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append("\0")
                    continue
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                if pre_tokenizer is not None:
                    words += [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
                elif normalized:
                    words.append(normalized)
            piece_offsets.append(len(words))
        return words, piece_offsets, added_ids


def _check_supported(spec: dict) -> None:
    if spec["model"].get("type") != "BPE":
        raise ValueError("the tokenizer's model is not BPE")
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )


def _build_character_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the id of that character plus ``suffix``, ending with ``_UNKNOWN``."""
    char_ids = {
        ord(token[0]): i
        for token, i in vocabulary.items()
        if token and token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, _UNKNOWN)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


class _Decoder:
    """Decodes token ids with an id-to-bytes lookup. Invalid ids map to a trailing null entry."""

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        decoder_type = spec["decoder"] and spec["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder_type}")
        tokens = {i: token for token, i in spec["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet() if decoder_type else {}

        token_bytes = [None] * (max(tokens, default=0) + 2)
        for i, token in tokens.items():
            in_alphabet = all(character in alphabet for character in token)
            token_bytes[i] = (
                bytes(map(alphabet.get, token)) if in_alphabet else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if decoder_type else b" "

    def texts(self, id_lists: pa.Array) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(_UNKNOWN).to_numpy()
        null_index = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < null_index), ids, null_index)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible bytes are unchanged; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
