"""Entry predicates and readers that produce one row per bundle or per entry.

A bundle's *patient id* is the ``fullUrl`` of its first entry. A *record* is a Patient entry that
has identifiers, extensions and addresses. A *condition* is an entry whose request URL is
``Condition``. Every function here parses each document once and requires no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    to_variant_object,
    try_variant_get,
    zeroifnull,
)

from chartlake.functions.projection import JsonNode, Reader
from chartlake.functions.variants import array_length, container_kind, text_at
from chartlake.operators.flatten import evaluate_once
from chartlake.sources.bronze import DOCUMENT_COLUMN, get_document_value

LOAD_COLUMNS = ("bundle_id", "modified_at", "loaded_at")


def is_patient(entry: JsonNode) -> Column:
    """Check whether the entry contains a Patient resource, complete or not."""
    return entry["resource"]["resourceType"].equals("Patient", any_case=True)


def is_array_missing_or_empty(entry: JsonNode, field_name: str) -> Column:
    """Check whether the resource's ``field_name`` is missing, empty or not an array."""
    return entry["resource"][field_name].length() == 0


def is_record(entry: JsonNode) -> Column:
    """Check whether the entry is a Patient that qualifies for the patient model."""
    is_incomplete = (
        is_array_missing_or_empty(entry, "identifier")
        | is_array_missing_or_empty(entry, "extension")
        | is_array_missing_or_empty(entry, "address")
    )
    return is_patient(entry) & ~is_incomplete


def is_condition(entry: JsonNode) -> Column:
    """Check whether the entry's request URL is ``Condition``, regardless of its resource type."""
    return entry["request"]["url"].equals("Condition", any_case=True)


def load_order() -> Column:
    """Return a sort key that puts entries in load order."""
    return struct("bundle_id", "entry_pos")


def record_recency() -> Column:
    """Return an oldest-to-newest sort key; within a bundle, the first record ranks as newest."""
    return struct("modified_at", "bundle_id", (-col("entry_pos")).alias("precedence"))


def bundle_rows(
    bronze: DataFrame,
    readers: Mapping[str, Reader],
    keep: tuple[str, ...] = LOAD_COLUMNS,
) -> DataFrame:
    """Return one row per bronze row, with ``patient_id`` and ``readers`` applied to its entries."""
    entries = JsonNode("_entries")
    columns = [reader(entries).alias(name) for name, reader in readers.items()]
    return _with_entries(bronze, entries).select(*keep, "patient_id", *columns)


def entry_rows(
    bronze: DataFrame, readers: Mapping[str, Reader], predicate: Reader | None = None
) -> DataFrame:
    """Return one row per entry that matches ``predicate``.

    Each row has the bundle's load columns, the entry position, the patient id and one column per
    reader. ``bronze`` may also be a persisted entry table, optionally filtered by resource type.
    """
    entries = JsonNode("_entries")
    entry = entries.element("_entry")
    columns = [reader(entry).alias(name) for name, reader in readers.items()]
    entry_filter = predicate(entry) if predicate else lit(True)
    if DOCUMENT_COLUMN in bronze.columns:
        exploded_entries = posexplode("_entries").alias("entry_pos", "_entry")
        df = _with_entries(bronze, entries).select(
            *LOAD_COLUMNS, "patient_id", exploded_entries
        )
    else:
        request = struct(col("request_url").alias("url")).alias("request")
        entry_struct = struct(col("full_url").alias("fullUrl"), request, "resource")
        typed_entry = try_variant_get(
            to_variant_object(entry_struct), "$", entry.data_type()
        )
        df = evaluate_once(bronze, "_entry", typed_entry)
    return df.where(entry_filter).select(
        *LOAD_COLUMNS, "entry_pos", "patient_id", *columns
    )


def _with_entries(bronze: DataFrame, entries: JsonNode) -> DataFrame:
    """Cast each entry array to the schema required by the expressions built on ``entries``."""
    patient_id = entries[0]["fullUrl"].text()
    typed_entries = get_document_value(bronze, "$.entry", entries.data_type())
    return evaluate_once(bronze, "_entries", typed_entries).withColumn(
        "patient_id", patient_id
    )


def describe_documents(documents_df: DataFrame) -> DataFrame:
    """Add ``root_kind``, ``patient_id`` and ``entry_count`` to rows of parsed documents."""
    document = col(DOCUMENT_COLUMN)
    return documents_df.withColumns(
        {
            "root_kind": coalesce(container_kind(document), lit("scalar")),
            "patient_id": text_at(document, "$.entry[0].fullUrl"),
            "entry_count": zeroifnull(array_length(document, "$.entry")),
        }
    )
