"""Map coded values to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def decode(
    code: Column, labels: Mapping, default: Column | str | None = None
) -> Column:
    """Return the label for ``code``, or ``default`` if unmapped. A ``None`` key matches null."""
    result = lit(default)
    for key, label in labels.items():
        result = when(code.eqNullSafe(key), label).otherwise(result)
    return result
