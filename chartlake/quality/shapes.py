"""JSON path profiling and schema inference for schemaless documents."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    lit,
    parse_json,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    schema_of_variant_agg,
    timestamp_micros,
    to_json,
    transform,
    try_variant_get,
    unix_micros,
    when,
)

from chartlake.operators.flatten import evaluate_once
from chartlake.sources.bronze import document_text

_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_COUNTS_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("resource_type", "path", "kind")]
    + [(name, pa.int64()) for name in ("occurrences", "bundle_count", "first_micros")]
)
_PATH_COUNTS_DDL = """resource_type string, path string, kind string,
    occurrences bigint, bundle_count bigint, first_micros bigint"""

# Lookahead that matches when an even number of backticks follows, i.e. outside a quoted field name.
_OUTSIDE_BACKTICKS = r"(?=(?:[^`]*+`[^`]*+`)*+[^`]*+\z)"
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]')


def path_census(bronze: DataFrame) -> DataFrame:
    """Count occurrences of each JSON path and value type per resource type, at any depth.

    Spark expressions cannot recurse, so each document is parsed and traversed once in Python.
    Each batch is pre-aggregated, so only its partial counts are shuffled.
    """
    return (
        bronze.select(document_text(bronze), unix_micros("modified_at"))
        .toDF("text", "micros")
        .mapInArrow(_count_paths, _PATH_COUNTS_DDL)
        .groupBy("resource_type", "path", "kind")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("bundle_count").alias("bundle_count"),
            timestamp_micros(F.min("first_micros")).alias("first_seen"),
        )
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences = Counter()
        bundle_counts = Counter()
        first_seen = {}
        for bundle in batch.sort_by([("micros", "descending")]).to_pylist():
            path_keys = [
                key
                for resource in _parse_resources(bundle["text"])
                for key in _extract_paths(resource)
            ]
            micros_by_key = dict.fromkeys(path_keys, bundle["micros"])
            occurrences.update(path_keys)
            bundle_counts.update(micros_by_key.keys())
            first_seen.update(micros_by_key)
        rows = []
        for key, count in occurrences.items():
            # JSON may contain an escaped unpaired surrogate. Replace it with "?", as Spark does.
            encoded_names = (name and name.encode(errors="replace") for name in key[:2])
            rows.append(
                (
                    *encoded_names,
                    _KINDS[key[2]],
                    count,
                    bundle_counts[key],
                    first_seen[key],
                )
            )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PATH_COUNTS_SCHEMA))
        )


def _parse_resources(text: str | None) -> list[dict]:
    """Return a bundle's resource objects, or ``[]`` if it is invalid JSON or has duplicate keys."""

    def require_unique_keys(pairs: list[tuple]) -> dict:
        return (
            fields
            if len(fields := dict(pairs)) == len(pairs)
            else raise_parse_error("a repeated key")
        )

    def raise_parse_error(message: str) -> None:
        raise ValueError(message)

    number_parsers = {
        "parse_int": Decimal,
        "parse_float": Decimal,
        "parse_constant": raise_parse_error,
    }
    try:
        document = json.loads(
            text or "", object_pairs_hook=require_unique_keys, **number_parsers
        )
    except ValueError:
        return []
    entries = document.get("entry") if type(document) is dict else None
    if type(entries) is not list:
        return []
    resources = (entry.get("resource") for entry in entries if type(entry) is dict)
    return [resource for resource in resources if type(resource) is dict]


def _extract_paths(resource: dict) -> list[tuple[str | None, str, type]]:
    """Return (uppercase resource type, path, Python type) for every value nested in a resource."""
    raw_type = resource.get("resourceType")
    resource_type = (
        None
        if raw_type is None
        else (
            raw_type if type(raw_type) is str else _to_canonical_json(raw_type)
        ).upper()
    )
    nodes = list(resource.items())
    for path, value in nodes:
        if type(value) is dict:
            nodes.extend([(f"{path}.{key}", item) for key, item in value.items()])
        elif type(value) is list:
            nodes.extend([(f"{path}[]", item) for item in value])
    return [(resource_type, path, type(value)) for path, value in nodes]


def _to_canonical_json(value: object) -> str:
    """Serialize to compact JSON with sorted keys and no exponents, like ``variants.as_text``."""
    if type(value) is dict:
        return (
            "{"
            + ",".join(
                f"{_to_canonical_json(key)}:{_to_canonical_json(value[key])}"
                for key in sorted(value)
            )
            + "}"
        )
    if type(value) is list:
        return "[" + ",".join(map(_to_canonical_json, value)) + "]"
    if type(value) is Decimal:
        return f"{value.normalize():f}"
    return json.dumps(value, ensure_ascii=False)


def infer_schemas(entries: DataFrame, max_depth: int = 64) -> DataFrame:
    """Infer one merged schema per resource type, as DDL that ``try_variant_get`` accepts.

    Fields that are always null or have conflicting types are typed VARIANT. So are objects and
    arrays nested deeper than ``max_depth``, since Spark types cannot nest without limit.
    Projecting onto the schema is lossless in both cases.
    """
    schema_ddl = schema_of_variant_agg("shape")
    schema_ddl = regexp_replace(
        schema_ddl, rf"\bOBJECT<{_OUTSIDE_BACKTICKS}", "STRUCT<"
    )
    schema_ddl = regexp_replace(
        schema_ddl, rf"\bVOID(?=[,>]){_OUTSIDE_BACKTICKS}", "VARIANT"
    )
    object_entries = entries.where(
        try_variant_get("resource", "$", "struct<>").isNotNull()
    )
    entries_with_json = evaluate_once(object_entries, "text", to_json("resource"))
    may_exceed_depth = regexp_count("text", lit(r"[\[{]")) > max_depth
    truncated_docs = _depth_limited_documents(
        when(may_exceed_depth, col("text")), max_depth
    )
    inference_inputs = coalesce(
        transform(truncated_docs, parse_json), array("resource")
    )
    return (
        entries_with_json.select(
            "resource_type", posexplode_outer(inference_inputs).alias("pos", "shape")
        )
        .groupBy("resource_type")
        .agg(
            count_if(col("pos") == 0).alias("resources"), schema_ddl.alias("schema_ddl")
        )
    )


def _depth_limited_documents(text: Column, max_depth: int) -> Column:
    """Return two copies of a document truncated at ``max_depth``, or null if within the limit.

    Deeper containers become ``[]`` in one copy and ``{}`` in the other, so the type conflict
    makes schema inference fall back to VARIANT.
    """

    def truncate_document(document: str) -> list[str] | None:
        segments, start, depth = [], 0, 0
        for token in _STRING_OR_BRACKET.finditer(document):
            if token[0] in "[{" and (depth := depth + 1) == max_depth + 1:
                segments.append(document[start : token.start()])
            elif token[0] in "]}" and (depth := depth - 1) == max_depth:
                start = token.end()
        return (
            [
                placeholder.join([*segments, document[start:]])
                for placeholder in ("[]", "{}")
            ]
            if segments
            else None
        )

    @arrow_udf("array<string>")
    def truncate_documents_udf(documents: pa.Array) -> pa.Array:
        copies = [
            document and truncate_document(document)
            for document in documents.to_pylist()
        ]
        return pa.array(copies, pa.list_(pa.string()))

    return truncate_documents_udf(text)
