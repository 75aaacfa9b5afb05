import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from chartlake.llm import jobs
from chartlake.llm.pieces import tokenizer_file
from chartlake.llm.token_files import TokenSequences, read_documents, write_token_files
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, write_table
from tests.llm.test_bpe import reference_token_ids


def expected_layout(rows: list[tuple]) -> list[tuple]:
    documents, start = [], 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = [*reference_token_ids(jobs.BYTE_TOKENIZER, text), 0]
        documents.append((doc_id, start, ids))
        start += len(ids)
    return documents


def test_token_sequences_match_reference_tokenizer(
    like_a_cluster, sample_dir, tmp_path
):
    rows = (
        read_sample_rows(sample_dir, "documents")
        + list(enumerate(EDGE_CASE_TEXTS, -5)) * 2
    )
    rows += [(None, "no id!"), (77, "1 2 3 " * 400_000)]
    result = jobs.token_sequences(
        like_a_cluster, write_table(tmp_path, "documents", rows)
    )
    assert_same_rows(
        result,
        [
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
            for doc_id, start, ids in expected_layout(rows)
        ],
    )


@pytest.mark.parametrize("length", [1, 16])
def test_sequence_reads_are_zero_copy(spark, tmp_path, length):
    rows = list(enumerate(EDGE_CASE_TEXTS[:-1]))
    output_dir = str(tmp_path / "tokens")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_args = (docs, output_dir, tokenizer_file(jobs.BYTE_TOKENIZER), 0, length)
    write_token_files(*write_args, sequences_per_batch=2, files=3)
    assert_same_rows(read_documents(spark, output_dir), expected_layout(rows))

    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    views = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == length and not ids.flags.owndata for ids, mask in views
    )
    unpadded_ids = np.concatenate([ids[mask.to_pylist()] for ids, mask in views])
    assert unpadded_ids.tolist() == [
        token for _, _, ids in expected_layout(rows) for token in ids
    ]

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(*write_args)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.token_sequences(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
