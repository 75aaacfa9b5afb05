import hashlib
import json
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from chartlake.llm import bpe, jobs
from chartlake.llm.pair_index import MergeRules, merge_words
from chartlake.llm.pieces import (
    PieceEncoder,
    supports_piecewise_encoding,
    tokenizer_file,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, write_table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'aAsté1<|> \u0085 　́\x1cßΣ語",
    "<|endoftext|>",
    "'ll",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def checksums(text: str | None) -> tuple:
    ids = reference_token_ids(jobs.WORD_TOKENIZER, text)
    decoded = library(jobs.WORD_TOKENIZER).decode(ids, skip_special_tokens=False)
    payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
    return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)


def test_job_matches_reference_tokenizer(spark, sample_dir, tmp_path):
    rows = (
        read_sample_rows(sample_dir, "documents") + list(enumerate(EDGE_CASE_TEXTS)) * 2
    )
    rows += [(None, "no id"), (5, "a very long text, " * 30_000)]
    result = jobs.bpe_round_trip(spark, write_table(tmp_path, "documents", rows))
    assert_same_rows(result, [(row[0], *checksums(row[1])) for row in rows])
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("bpe_ids(") == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.bpe_round_trip(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )


def test_byte_level_encoding_round_trips(spark):
    path = tokenizer_file(jobs.BYTE_TOKENIZER)
    encoded_df = bpe.encode(
        spark.createDataFrame(zip(EDGE_CASE_TEXTS), "text string"), path
    )
    result = encoded_df.select("token_ids", bpe.decode(col("token_ids"), path))
    assert_same_rows(
        result,
        [
            (reference_token_ids(jobs.BYTE_TOKENIZER, t), t or "")
            for t in EDGE_CASE_TEXTS
        ],
    )


def test_decode_skips_invalid_token_ids(spark):
    ids_df = spark.createDataFrame(
        [([0, None, 10**6, -3, 1],), (None,), ([],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        bpe.decode(col("ids"), tokenizer_file(jobs.WORD_TOKENIZER))
    )
    assert_same_rows(decoded_df, [('! "',), ("",), ("",)])


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    def encode_pieces(pieces):
        piece_ids = [reference_token_ids(name, piece) for piece in pieces]
        return np.array(sum(piece_ids, []), int), np.array(
            list(map(len, piece_ids)), int
        )

    ids, offsets = PieceEncoder(encode_pieces, cut=True)(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(name, text) for text in texts]


def test_piecewise_encoding_requires_known_tokenizer_config():
    assert supports_piecewise_encoding(library(jobs.WORD_TOKENIZER).to_str())
    spec = json.loads(library(jobs.BYTE_TOKENIZER).to_str())
    assert supports_piecewise_encoding(json.dumps(spec))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert not supports_piecewise_encoding(json.dumps(spec))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=14), max_size=6))
def test_merge_words_matches_sequential_merges(words):
    rules = [
        (0, 0, 2),
        (0, 1, 3),
        (2, 2, 4),
        (3, 3, 5),
        (1, 2, 6),
        (4, 0, 7),
        (1, 1, 8),
    ]

    def apply_merges(word):
        for left, right, token in rules:
            for i in range(len(word) - 1):
                if word[i : i + 2] == [left, right]:
                    return apply_merges([*word[:i], token, *word[i + 2 :]])
        return word

    symbols = np.array(sum(words, []), int)
    lengths = np.array(list(map(len, words)), int)
    tokens, counts = merge_words(symbols, lengths, MergeRules(np.array(rules)))
    assert tokens.tolist() == sum(map(apply_merges, words), [])
    assert counts.tolist() == [len(apply_merges(word)) for word in words]


def test_rejects_out_of_order_merge_rules():
    with pytest.raises(ValueError, match="after the merges"):
        MergeRules(np.array([(2, 0, 3), (0, 1, 2)]))
