"""Strict parsing and repair of JSON text."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Spark recurses once per variant nesting level and overflows its default stack just past this
# depth. Its key length limit is not configurable.
MAX_DEPTH = 1000
MAX_KEY_LENGTH = 50_000

_UNLIMITED = str(2**31 - 1)
_STRICT_SYNTAX = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": str(MAX_DEPTH + 1),
}

# Possessive quantifiers keep matching linear and avoid stack overflows on strings of any length.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NULL_FIELD = rf"\s*+{_STRING}\s*+:\s*+null\s*+"
_NULL_FIELDS_OR_STRING = rf"({_STRING})|,{_NULL_FIELD}|(\{{)(?:{_NULL_FIELD},?)++"


def _wrap_with_hash(text: Column) -> Column:
    """Build ``[text,hash]``, whose second element is the hash only if ``text`` is a single value.

    Spark's parsers ignore trailing content after the first value. Brackets alone would not detect
    it, since the text could close them. The hash is a safe sentinel: text cannot contain its own.
    """
    return concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))


def parse_wrapped(text: Column, stop_if_too_complex: bool = False) -> Column:
    """Return a variant array whose first element is the parsed ``text``.

    The result is null unless ``text`` is exactly one RFC 8259 value without duplicate keys. The
    fast parser also rejects very long strings and numbers, so rejected input falls back to a
    parser without those limits.
    """

    def hash_matches(parsed: Column) -> Column:
        return try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)

    fallback = to_variant_object(
        from_json(_wrap_with_hash(text), "array<variant>", _STRICT_SYNTAX)
    )
    attempts = [try_parse_json(_wrap_with_hash(text)), fallback]
    if stop_if_too_complex:
        message = f"over {MAX_DEPTH} levels or {MAX_KEY_LENGTH} characters in a key; its MD5 is "
        error_expr = raise_error(concat(lit(f"a document has {message}"), md5(text)))
        attempts.append(when(is_too_complex(text), error_expr))
    # Filtering a one-element array lets the hash check and the result share a single parse.
    return get(F.filter(array(coalesce(*attempts)), hash_matches), 0)


def parse_strict(
    text: Column,
    path: str = "$",
    data_type: str = "variant",
    stop_if_too_complex: bool = False,
) -> Column:
    """Return the value at ``path``; null unless ``text`` is one RFC 8259 value with unique keys."""
    return try_variant_get(
        parse_wrapped(text, stop_if_too_complex), "$[0]" + path[1:], data_type
    )


def is_too_complex(text: Column) -> Column:
    """Check whether ``text`` has balanced brackets but exceeds the depth or key length limit."""
    brackets = regexp_replace(text, rf'(?:{_STRING}|[^"\[\]{{}}]++)++', "")

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    keys = regexp_extract_all(text, lit(rf"({_STRING})\s*+:|{_STRING}"))
    has_long_key = exists(keys, lambda key: length(key) > MAX_KEY_LENGTH + 2)
    return aggregate(
        split(brackets, ""),
        lit([0, 0]),
        track_depth,
        lambda acc: (acc[0] == 0) & ((acc[1] > MAX_DEPTH) | has_long_key),
    )


def is_well_formed(text: Column) -> Column:
    """Check whether ``text`` is exactly one RFC 8259 value. Duplicate keys are allowed."""
    parsed_hash = get(
        from_json(_wrap_with_hash(text), "array<string>", _STRICT_SYNTAX), 1
    )
    return parsed_hash.eqNullSafe(xxhash64(text).cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only JSON whitespace."""
    return ~text.rlike(r"[^ \t\r\n]")


def strip_null_fields(text: Column) -> Column:
    """Remove null object fields from well-formed JSON at every nesting level."""
    return regexp_replace(text, _NULL_FIELDS_OR_STRING, "$1$2")


def count_fields(text: Column) -> Column:
    """Count the object fields in well-formed JSON by counting colons outside strings."""
    return length(regexp_replace(text, rf'(?:{_STRING}|[^":]++)++', ""))


def count_strings(text: Column) -> Column:
    """Count the keys and string values in well-formed JSON without using a regex."""
    without_escapes = replace(replace(text, lit("\\\\")), lit('\\"'))
    quote_count = octet_length(without_escapes) - octet_length(
        replace(without_escapes, lit('"'))
    )
    return (quote_count / 2).cast("int")


def deduplicate_keys(texts: Column) -> Column:
    """Deduplicate the keys in an array of well-formed JSON strings, keeping the last value."""

    def deduplicate(text: str) -> str:
        hooks = {
            "object_hook": _serialize_object,
            "parse_int": _RawJson,
            "parse_float": _RawJson,
        }
        return _write(json.loads(text, **hooks))

    @arrow_udf("array<string>")
    def deduplicate_batch(batch: pa.Array) -> pa.Array:
        deduplicated = [
            row and [deduplicate(text) for text in row] for row in batch.to_pylist()
        ]
        return pa.array(deduplicated, pa.list_(pa.string()))

    return deduplicate_batch(texts)


class _RawJson(str):
    """Already serialized JSON, written verbatim to preserve the original number formatting."""


def _serialize_object(fields: dict) -> _RawJson:
    members = (f"{json.dumps(key)}:{_write(value)}" for key, value in fields.items())
    return _RawJson("{" + ",".join(members) + "}")


def _write(value: object) -> str:
    """Serialize a value whose nested objects are already serialized.

    Uses an explicit stack because array nesting may exceed Python's recursion limit.
    """
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, list):
            tokens = [
                part for element in reversed(item) for part in (_RawJson(","), element)
            ]
            stack += [_RawJson("]"), *tokens[1:], _RawJson("[")]
        else:
            parts.append(item if isinstance(item, _RawJson) else json.dumps(item))
    return "".join(parts)
