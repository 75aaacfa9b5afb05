"""JSON file format options, and parsing of raw files into documents or rejection reasons."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    equal_null,
    exists,
    flatten,
    forall,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    parse_json,
    split,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)

from chartlake.functions import json_text
from chartlake.functions.compression import gunzip
from chartlake.operators.flatten import evaluate_once, with_parsed_json

COMPRESSIONS = ("auto", "gzip", "none")


@dataclass(frozen=True)
class JsonFormat:
    """Parsing options. By default a file must be a single UTF-8 JSON value with no duplicate keys.

    Attributes:
        compression: ``auto`` decompresses ``.gz`` files, ``gzip`` all files, ``none`` no files.
        replace_invalid_utf8: replace invalid sequences with U+FFFD instead of rejecting the file.
        allow_duplicate_keys: accept duplicate keys, keeping the last value.
        document_per_line: fall back to JSON Lines if the file is not a single document.
        strip_null_values: recursively remove null object fields.
        strip_outer_array: treat each element of a top-level array as a document.
        keep_text: retain each file's decompressed, repaired text alongside its parsed documents.
        max_unpacked_bytes: reject gzip files above this decompressed size; unlimited by default.
    """

    compression: str = "auto"
    replace_invalid_utf8: bool = False
    allow_duplicate_keys: bool = False
    document_per_line: bool = False
    strip_null_values: bool = False
    strip_outer_array: bool = False
    keep_text: bool = False
    max_unpacked_bytes: int | None = None

    def __post_init__(self):
        if self.compression not in COMPRESSIONS:
            raise ValueError(
                f"compression must be one of {COMPRESSIONS}: {self.compression!r}"
            )


STRICT = JsonFormat()


def parse_files(files_df: DataFrame, file_format: JsonFormat = STRICT) -> DataFrame:
    """Parse each file into ``documents``, or reject the whole file with a ``reason``.

    Reasons are UNREADABLE, BAD_UTF8, EMPTY, MALFORMED and DUPLICATE_KEY for invalid files,
    TOO_LARGE for the configured size limit, and TOO_COMPLEX for parser limits. The columns
    ``had_bad_utf8``, ``had_duplicate_key`` and ``fields_removed`` record the repairs made by the
    format options. Valid files are parsed once; only parse failures get further checks.
    """
    df = _with_text(files_df, file_format)
    df = _with_documents(df, file_format)
    df = evaluate_once(df, "reason", _rejection_reason())
    df = df.withColumns(
        {
            "documents": when(col("reason").isNull(), col("documents")),
            "fields_removed": lit(0),
        }
    )
    if file_format.strip_null_values:
        df = _strip_null_fields(df)
    if file_format.strip_outer_array:
        df = df.withColumn(
            "documents", flatten(transform("documents", _unwrap_outer_array))
        )
    kept_text = when(lit(file_format.keep_text), array_join("texts", "\n")).alias(
        "kept_text"
    )
    repair_columns = ["had_bad_utf8", "had_duplicate_key", "fields_removed"]
    return df.select(
        *files_df.columns, "documents", "reason", *repair_columns, kept_text
    )


def _with_text(files_df: DataFrame, file_format: JsonFormat) -> DataFrame:
    """Decompress ``content`` into ``text``, which is null unless it is valid or repaired UTF-8."""
    raw = col("content")
    max_bytes = file_format.max_unpacked_bytes
    too_large = lit(False)
    if file_format.compression != "none":
        is_gzip = col("file_name").endswith(".gz") | lit(
            file_format.compression == "gzip"
        )
        # The inner condition avoids sending uncompressed files to the Python worker.
        raw = when(is_gzip, gunzip(when(is_gzip, raw), max_bytes)).otherwise(raw)
        if max_bytes is not None:
            too_large = is_gzip & (octet_length("raw") > max_bytes)
    df = evaluate_once(files_df, "raw", raw.cast("string"))
    decode_utf8 = (
        make_valid_utf8 if file_format.replace_invalid_utf8 else try_validate_utf8
    )
    df = evaluate_once(df, "text", decode_utf8("raw"))
    flags = {
        "unreadable": isnull("raw"),
        "too_large": too_large,
        "had_bad_utf8": ~equal_null("text", "raw"),
    }
    return df.withColumns(flags).drop("raw")


def _with_documents(df: DataFrame, file_format: JsonFormat) -> DataFrame:
    """Replace ``text`` with parallel arrays ``texts`` and ``documents`` (null where unparsed)."""
    df = with_parsed_json(df, "text", "whole")
    parse_failed = col("whole").isNull()
    texts = when(isnotnull("text"), array("text"))
    documents = array("whole")
    if file_format.document_per_line:
        lines = F.filter(split("text", "\n"), lambda line: ~json_text.is_blank(line))
        texts = when(parse_failed, lines).otherwise(texts)
    df = df.withColumns({"texts": texts, "had_duplicate_key": lit(False)}).drop("text")
    reparsed = transform("texts", lambda text: json_text.parse_strict(text))
    if file_format.document_per_line:
        documents = when(parse_failed, reparsed).otherwise(documents)
    df = evaluate_once(df, "documents", documents)

    if file_format.allow_duplicate_keys:
        had_duplicate_key = col("had_duplicate_key")
        deduplicated = json_text.deduplicate_keys(when(had_duplicate_key, col("texts")))
        df = evaluate_once(
            df, "had_duplicate_key", _any_unparsed() & _all_well_formed()
        )
        df = evaluate_once(df, "texts", coalesce(deduplicated, "texts"))
        df = evaluate_once(
            df,
            "documents",
            when(had_duplicate_key, reparsed).otherwise(col("documents")),
        )
    return df


def _any_unparsed() -> Column:
    return exists("documents", lambda document: document.isNull())


def _all_well_formed() -> Column:
    return forall("texts", json_text.is_well_formed)


def _rejection_reason() -> Column:
    return (
        when(col("unreadable"), "UNREADABLE")
        .when(col("too_large"), "TOO_LARGE")
        .when(col("texts").isNull(), "BAD_UTF8")
        .when(
            _any_unparsed() | (array_size("documents") == 0),
            when(forall("texts", json_text.is_blank), "EMPTY")
            .when(_all_well_formed(), "DUPLICATE_KEY")
            .when(exists("texts", json_text.is_too_complex), "TOO_COMPLEX")
            .otherwise("MALFORMED"),
        )
    )


def _strip_null_fields(df: DataFrame) -> DataFrame:
    """Remove null fields from accepted files, reparsing only the files that changed."""

    def count_strings(column_name: str) -> Column:
        return json_text.count_strings(array_join(column_name, " "))

    should_strip = col("reason").isNull() & exists(
        "texts", lambda text: text.contains("null")
    )
    stripped = when(should_strip, transform("texts", json_text.strip_null_fields))
    df = evaluate_once(df, "stripped", stripped.otherwise(col("texts")))
    changed = col("stripped") != col("texts")
    reparsed = transform("stripped", lambda text: parse_json(text))
    return df.withColumns(
        {
            "documents": when(changed, reparsed).otherwise(col("documents")),
            # Removing a null field removes exactly one JSON string: its key.
            "fields_removed": when(
                changed, count_strings("texts") - count_strings("stripped")
            ).otherwise(0),
            "texts": col("stripped"),
        }
    )


def _unwrap_outer_array(document: Column) -> Column:
    return coalesce(try_variant_get(document, "$", "array<variant>"), array(document))
