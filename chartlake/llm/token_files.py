"""Packed training sequences stored as Arrow files that data loaders can memory-map.

A folder contains Arrow IPC files: streams of record batches, with a footer that locates each batch.
Each row is one sequence:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``documents``: the ``doc_id`` and ``end`` offset of each document that ends in the sequence.

Documents are packed contiguously. The Parquet table ``_index`` lists the files in order, with each
file's sequence and token offsets. It is written last and is the source of truth for readers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, zeroifnull
from tokenizers import Tokenizer

from chartlake.llm.arrays import list_array
from chartlake.llm.files import new_file
from chartlake.llm.frames import limit_arrow_batch_size, shuffle_cleanup
from chartlake.llm.pieces import (
    PieceEncoder,
    supports_piecewise_encoding,
    pack_token_ids,
    sanitize_text,
)
from chartlake.operators.skew import get_shuffle_partitions
from chartlake.sources.paths import resolve_arrow_path

_INDEX = "_index"
_PIECES_PER_CALL = 2048


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    files: int | None = None,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the tokens in ``doc_id`` order.

    The texts are range-partitioned into at most ``files`` files, by default one per shuffle
    partition, and each task streams its own file. ``folder`` must not already contain an index.

    Null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered by
    text, and null ids sort last. Empty input produces an empty index. Other columns are ignored.
    """
    if min(sequence_length, sequences_per_batch) < 1 or end_id < 0:
        raise ValueError("sizes must be positive, and end_id must not be negative")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    piecewise = supports_piecewise_encoding(tokenizer_json)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    schema = _file_schema(
        pa.uint16() if max_token_id < 1 << 16 else pa.uint32(), sequence_length
    )
    # Workers reuse a broadcast value across tasks, which preserves the cache of encoded pieces.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = PieceEncoder(
                _library_encoder(tokenizer_json), piecewise
            )
        encoder = worker_state.value["encoder"]
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}.arrow"
        with new_file(folder, file_name) as sink, pa.ipc.new_file(
            sink, schema
        ) as writer:
            packer = _Packer(writer.write_batch, schema, sequences_per_batch)
            for batch in chain([first_batch], batches):
                token_ids, offsets = encoder(batch["text"])
                doc_ends = offsets[1:] + np.arange(1, len(offsets))
                packer.add(
                    np.insert(token_ids, offsets[1:], end_id), batch["doc_id"], doc_ends
                )
            packer.finish(padding_id=end_id)
        counts = {
            "sequences": -(-packer.tokens // sequence_length),
            "tokens": packer.tokens,
        }
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": file_name, **counts}]
        )

    limit_arrow_batch_size(docs.sparkSession)
    sort_key = asc_nulls_last("doc_id")
    file_stats = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(files or get_shuffle_partitions(docs), sort_key)
        .sortWithinPartitions(sort_key, "text")
        .withColumn("text", sanitize_text("text"))
        .mapInArrow(
            write_partition, "part long, file string, sequences long, tokens long"
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = {
        "first_sequence": zeroifnull(F.sum("sequences").over(preceding_files)),
        "first_token": zeroifnull(F.sum("tokens").over(preceding_files)),
    }
    with shuffle_cleanup(docs.sparkSession):
        file_stats.withColumns(offset_columns).write.parquet(f"{folder}/{_INDEX}")


def read_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a folder's token files as one row per document: ``doc_id``, ``start``, ``token_ids``.

    ``start`` is the document's token offset in the corpus, excluding padding. The end token is
    included. With ``as_bytes``, token ids are packed little-endian 32-bit integers, not an array.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            reader = _open(folder, entry["file"])
            sequence_batches = map(reader.get_batch, range(reader.num_record_batches))
            for docs in _unpack(sequence_batches, entry["first_token"]):
                token_ids = (
                    pack_token_ids(docs["token_ids"]) if as_bytes else docs["token_ids"]
                )
                yield docs.set_column(2, "token_ids", token_ids)

    limit_arrow_batch_size(spark)
    index = spark.read.parquet(f"{folder}/{_INDEX}").select("file", "first_token")
    partitioned = index.repartition(max(1, index.count()))
    id_type = "binary" if as_bytes else "array<int>"
    return partitioned.mapInArrow(
        read_partition, f"doc_id long, start long, token_ids {id_type}"
    )


class TokenSequences:
    """Random access to a folder's sequences for training loops. Local files are memory-mapped."""

    def __init__(self, folder: str):
        filesystem, root = resolve_arrow_path(folder)
        self._folder = folder
        self._index = pq.read_table(f"{root}/{_INDEX}", filesystem=filesystem).sort_by(
            "part"
        )
        self._ends = np.cumsum(self._index["sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        (entry,) = self._index.slice(
            np.searchsorted(self._ends, number, "right"), 1
        ).to_pylist()
        reader = _open(self._folder, entry["file"])
        batch_index, row = divmod(
            number - entry["first_sequence"], reader.get_batch(0).num_rows
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _file_schema(id_type: pa.DataType, sequence_length: int) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(pa.struct({"doc_id": pa.int64(), "end": pa.int32()})),
        }
    )


def _open(folder: str, file_name: str) -> pa.ipc.RecordBatchFileReader:
    filesystem, root = resolve_arrow_path(folder)
    return pa.ipc.open_file(filesystem.open_input_file(f"{root}/{file_name}"))


def _library_encoder(
    tokenizer_json: str,
) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_encode_pieces, tokenizer)


def _encode_pieces(
    tokenizer: Tokenizer, pieces: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    token_ids = []
    token_counts = np.zeros(len(pieces), np.int64)
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = pieces[start : start + _PIECES_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids += encoding.ids
        np.add.at(token_counts, start + np.array(encoding.word_ids, np.int64), 1)
    return np.array(token_ids, np.int32), token_counts


class _Packer:
    """Packs a stream of tokenized documents into record batches of fixed-length sequences."""

    def __init__(
        self,
        emit: Callable[[pa.RecordBatch], None],
        schema: pa.Schema,
        sequences_per_batch: int,
    ):
        self.tokens = 0
        self._emit, self._schema = emit, schema
        self._length = schema.field("input_ids").type.list_size
        self._batch_tokens = sequences_per_batch * self._length
        self._ids = np.empty(
            0, schema.field("input_ids").type.value_type.to_pandas_dtype()
        )
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)

    def add(
        self, token_ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray
    ) -> None:
        """Buffer the documents and emit any full batches."""
        self.tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, len(self._ids) + doc_ends)
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))
        while len(self._ids) >= self._batch_tokens:
            self._flush(self._ids[: self._batch_tokens], self._batch_tokens)

    def finish(self, padding_id: int) -> None:
        """Flush the remaining tokens, padding the last sequence to full length."""
        if num_tokens := len(self._ids):
            padding = (0, -num_tokens % self._length)
            self._flush(
                np.pad(self._ids, padding, constant_values=padding_id), num_tokens
            )

    def _flush(self, token_ids: np.ndarray, num_tokens: int) -> None:
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(token_ids) + 1, self._length) + 1
        )
        num_docs = doc_offsets[-1]
        relative_ends = ((self._ends[:num_docs] - 1) % self._length + 1).astype(
            np.int32
        )
        documents = pa.StructArray.from_arrays(
            [self._doc_ids[:num_docs], relative_ends], ["doc_id", "end"]
        )
        mask = np.repeat([True, False], [num_tokens, len(token_ids) - num_tokens])
        columns = [
            pa.FixedSizeListArray.from_arrays(token_ids, self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            list_array(documents, doc_offsets),
        ]
        self._emit(pa.record_batch(columns, schema=self._schema))
        self._ids = self._ids[num_tokens:]
        self._doc_ids, self._ends = (
            self._doc_ids[num_docs:],
            self._ends[num_docs:] - num_tokens,
        )


def _unpack(
    batches: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of one file, which starts at ``token_offset`` in the corpus."""
    token_ids = np.empty(0, np.int32)
    for batch in batches:
        documents = batch["documents"].flatten()
        rows = batch["documents"].value_parent_indices().to_numpy()
        doc_ends = (
            rows * batch["input_ids"].type.list_size + documents.field("end").to_numpy()
        )
        offsets = np.append(0, len(token_ids) + doc_ends)
        token_ids = np.append(
            token_ids, batch["input_ids"].flatten().to_numpy().astype(np.int32)
        )
        yield pa.record_batch(
            {
                "doc_id": documents.field("doc_id"),
                "start": token_offset + offsets[:-1],
                "token_ids": list_array(token_ids[: offsets[-1]], offsets),
            }
        )
        token_ids = token_ids[offsets[-1] :]
        token_offset = token_offset + offsets[-1]
