"""Convert raw documents into token ids for a cleaned, deduplicated and weighted training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the ``documents`` schema; extra columns are dropped. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from chartlake.llm.frames import WORD, shuffle_cleanup
from chartlake.llm.jaccard_join import JaccardJoin
from chartlake.llm.jobs import (
    SOURCE_WEIGHTS,
    WORD_TOKENIZER,
    read_table,
    with_bpe_checksums,
)
from chartlake.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from chartlake.llm.line_dedup import delete_repeated_lines
from chartlake.llm.mixing import SourceMix, assign_cyclic_weights
from chartlake.llm.pieces import tokenizer_file
from chartlake.workspace import expiring_steps, new_workspace_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one known language.

    The model is trained on the labelled rows, so every row is dropped if there are no labels.
    """
    docs = docs.select(*COLUMNS)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        identify_languages(docs, fit_language_model(docs))
        .where(is_known)
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that lose all their words."""
    cleaned_df = delete_repeated_lines(docs.select(*COLUMNS))
    return _recompute_n_chars(
        cleaned_df.where((size("deleted_runs") == 0) | col("text").rlike(WORD))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicate documents, choosing the smallest id."""
    return JaccardJoin.of(docs.select(*COLUMNS)).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words; upsampled documents are repeated."""
    docs = docs.select(*COLUMNS)
    return _recompute_n_chars(
        SourceMix.plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and checksums of the ids and the decoded text."""
    return with_bpe_checksums(
        docs.select(*COLUMNS), tokenizer_file(WORD_TOKENIZER)
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_workspace_path(spark, name)
        with expiring_steps(spark), shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)
