"""Column expressions over JSON that infer the minimal read schema from the accessed paths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, get, lit, transform

from chartlake.functions.dates import leading_date
from chartlake.functions.variants import as_text, to_number

_ELEMENTS = "[]"
_WHOLE = "$"
_STRING = "$string"


class JsonNode:
    """A node in a JSON document, accessed as in ``patient["name"][0]["family"].text()``.

    The root records every path accessed through it. Once all expressions are built, ``data_type``
    returns a nested schema pruned to those paths, so a document is converted in a single cast and
    unused fields are skipped. A value that does not match the expected type is read as null.
    """

    def __init__(self, place: Column | str, steps: dict | None = None):
        self._place = place
        self._steps = {} if steps is None else steps

    def __getitem__(self, key: str | int) -> JsonNode:
        if isinstance(key, int):
            return self.element(get(self._place, key))
        child = (
            f"{self._place}.`{key}`"
            if isinstance(self._place, str)
            else self._place[key]
        )
        return JsonNode(child, self._steps.setdefault(key, {}))

    def element(self, column: Column | str) -> JsonNode:
        """Treat ``column``, such as the output of an explode, as an element of this array."""
        return JsonNode(column, self._steps.setdefault(_ELEMENTS, {}))

    def value(self) -> Column:
        """Return the entire value as a variant."""
        return self._read_as(_WHOLE)

    def text(self) -> Column:
        """Return the value as a string."""
        return as_text(self.value())

    def upper(self) -> Column:
        """Return the value as an uppercase string."""
        return F.upper(self.text())

    def date(self) -> Column:
        """Parse the value's yyyy-MM-dd prefix as a date."""
        return leading_date(self._string())

    def number(self) -> Column:
        """Return the value as a double."""
        return to_number(self._string())

    def equals(self, expected: str, any_case: bool = False) -> Column:
        """Check null-safe equality with ``expected``; a missing value gives false."""
        if any_case:
            return F.upper(self._string()).eqNullSafe(expected.upper())
        return self._string().eqNullSafe(expected)

    def length(self) -> Column:
        """Return the size of this array, or 0 if there is no array."""
        self._steps.setdefault(_ELEMENTS, {})
        return coalesce(array_size(self._place), lit(0))

    def map(self, reader: Reader) -> Column:
        """Apply ``reader`` to each element and return the results as an array."""
        return transform(self._place, lambda item: reader(self.element(item)))

    def where(self, predicate: Reader) -> JsonNode:
        """Filter this array to the elements that match ``predicate``."""
        return JsonNode(
            F.filter(self._place, lambda item: predicate(self.element(item))),
            self._steps,
        )

    def data_type(self) -> str:
        """Return the Spark DDL type covering every path accessed from this node so far."""
        return _data_type(self._steps)

    def _string(self) -> Column:
        """Return the value as a string, cast once for all uses and without normalizing numbers."""
        return self._read_as(_STRING).try_cast("string")

    def _read_as(self, type_marker: str) -> Column:
        self._steps[type_marker] = {}
        return col(self._place) if isinstance(self._place, str) else self._place


Reader = Callable[[JsonNode], Column]


def _data_type(steps: dict) -> str:
    if steps and steps.keys() <= {_WHOLE, _STRING}:
        return "variant" if _WHOLE in steps else "string"
    if steps.keys() == {_ELEMENTS}:
        return f"array<{_data_type(steps[_ELEMENTS])}>"
    if steps.keys() & {_WHOLE, _STRING, _ELEMENTS}:
        raise ValueError(
            f"one JSON value is read in conflicting shapes: {sorted(steps)}"
        )
    fields = ",".join(
        f"`{name}`:{_data_type(children)}" for name, children in steps.items()
    )
    return f"struct<{fields}>"
