"""Typed accessors for variant columns. A missing path returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    lit,
    map_keys,
    regexp_extract,
    schema_of_variant,
    try_variant_get,
    when,
)

# Enough optional decimal places to format the smallest double.
_PLAIN_DECIMAL = "0." + "#" * 340
_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# Casting to these types gives a container's size without copying its contents.
_ANY_ARRAY = "array<struct<>>"
_ANY_OBJECT = "map<string,struct<>>"


def as_text(value: Column) -> Column:
    """Convert a variant to a string.

    Numbers use plain decimal notation without trailing zeros; objects and arrays become JSON.
    A number with an exponent or over 38 digits is stored as a double, and is null on overflow.
    """
    number = value.try_cast("double")
    finite = when(F.abs(number) < float("inf"), number)
    formatted = call_function("format_number", finite, lit(_PLAIN_DECIMAL))
    return when(schema_of_variant(value) == "DOUBLE", formatted).otherwise(
        value.try_cast("string")
    )


def text_at(value: Column, path: str) -> Column:
    """Return the text at a JSON path such as ``$.name[0].family``."""
    return as_text(try_variant_get(value, path, "variant"))


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, return null for literals such as NaN."""
    return regexp_extract(text, _NUMBER, 0).try_cast("double")


def array_length(value: Column, path: str = "$") -> Column:
    """Return the size of the array at ``path``, or null if there is no array."""
    return array_size(try_variant_get(value, path, _ANY_ARRAY))


def key_count(value: Column) -> Column:
    """Return the number of keys in an object, or null for any other value."""
    return array_size(map_keys(try_variant_get(value, "$", _ANY_OBJECT)))


def container_kind(value: Column) -> Column:
    """Return the container type, ``object`` or ``array``, or null for a scalar."""
    is_object = key_count(value).isNotNull()
    is_array = array_length(value).isNotNull()
    return when(is_object, "object").when(is_array, "array")


def json_kind(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    scalar_type = schema_of_variant(value)
    scalar_kind = (
        when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type == "VOID", "null")
        .when(value.isNotNull(), "number")
    )
    return coalesce(container_kind(value), scalar_kind)
