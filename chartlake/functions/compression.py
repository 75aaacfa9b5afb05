"""Decompression of binary columns, for which Spark has no built-in function."""

import gzip
import io
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def gunzip(content: Column, max_bytes: int | None = None) -> Column:
    """Decompress a column of gzip data, returning null for corrupt input.

    Decompression stops shortly after exceeding ``max_bytes``, so a longer result may be truncated.
    """

    def decompress(compressed: bytes | None) -> bytes | None:
        if not compressed:
            return None
        decompressed = bytearray()
        try:
            with gzip.GzipFile(fileobj=io.BytesIO(compressed)) as stream:
                while chunk := stream.read(io.DEFAULT_BUFFER_SIZE * 8):
                    decompressed += chunk
                    if max_bytes is not None and len(decompressed) > max_bytes:
                        break
        except (OSError, EOFError, zlib.error):
            return None
        return bytes(decompressed)

    @arrow_udf("binary")
    def decompress_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [decompress(compressed) for compressed in batch.to_pylist()], batch.type
        )

    return decompress_batch(content)
