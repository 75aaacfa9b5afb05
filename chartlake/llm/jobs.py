"""Jobs that run each operator over a full table with production parameters.

Each job takes (spark, data_dir), where ``data_dir`` holds ``documents``, ``pages`` and
``embeddings`` as Parquet. Where an operator's output is as large as the corpus, the job reports
per-row sizes and checksums instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    regexp_count,
    sha2,
    size,
    transform,
    zeroifnull,
)

from chartlake.llm import bpe, token_files, warc
from chartlake.llm.embedding_dedup import find_near_duplicate_vectors
from chartlake.llm.jaccard_join import JaccardJoin
from chartlake.llm.language_id import fit_language_model, identify_languages
from chartlake.llm.line_dedup import delete_repeated_lines
from chartlake.llm.mixing import SourceMix, assign_cyclic_weights
from chartlake.llm.pieces import tokenizer_file
from chartlake.llm.substring_dedup import remove_repeated_substrings
from chartlake.llm.vectors import is_finite
from chartlake.llm.voronoi_knn import top_inner_products
from chartlake.workspace import new_workspace_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisits, and report each reassembled capture."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_workspace_path(spark, "warc")
    )
    return warc.archived_pages(warc.read_captures(archives))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th vector id, quantizing to 1/256."""
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite(col("embedding")))
        .select(col("vec_id").alias("id"), quantized.alias("vector"))
    )
    neighbours_df = top_inner_products(
        vectors_df.where(col("id") % 50 == 0), vectors_df, k=5
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_bpe_checksums(docs_df, tokenizer_file(WORD_TOKENIZER)).drop(
        "text", "token_ids"
    )


def with_bpe_checksums(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 checksums of the ids and decoded text."""
    checksums = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.round_trip(docs_df, tokenizer_path)
        .withColumns(checksums)
        .drop("packed_ids", "decoded")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's 50-byte substrings that also occur in an earlier document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a fifth of the documents held out of training."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs_df.where(fold != 0))
    held_out = coalesce(fold == 0, lit(True)).alias("held_out")
    return identify_languages(docs_df, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the corpus word count across sources by weight, capped at three epochs each."""
    docs_df = read_table(spark, data_dir, "documents")
    return SourceMix.plan(
        docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    ).allocation()


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as training sequences and return their offsets, lengths and checksums."""
    output_dir = new_workspace_path(spark, "tokens")
    docs_df = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs_df, output_dir, tokenizer_file(BYTE_TOKENIZER), end_id=0
    )
    return token_files.read_documents(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.8 or more."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).components()


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and report removals per document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_lines = zeroifnull(regexp_count("text", lit("\n")) + 1).cast("long")
    run_lengths = transform(
        "deleted_runs", lambda run: run["last_line"] - run["first_line"] + 1
    )
    n_removed = aggregate(run_lengths, lit(0), lambda total, length: total + length)
    return delete_repeated_lines(docs_df.withColumn("n_lines", n_lines)).select(
        "doc_id",
        "n_lines",
        n_removed.cast("long").alias("n_removed"),
        "deleted_runs",
        "text",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of 0.93 or more."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
