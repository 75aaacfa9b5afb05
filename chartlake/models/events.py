"""The event model: encounters, observations, procedures, immunizations and allergies."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from chartlake.functions.projection import JsonNode, Reader
from chartlake.functions.variants import json_kind
from chartlake.models.bundles import entry_rows

Path = tuple[str | int, ...]


@dataclass(frozen=True)
class EventKind:
    """Paths to the date, coding and status fields of a resource type."""

    resource_type: str
    date: Path
    coding: Path = ("code", "coding", 0)
    status: str = "status"


# The FHIR STU3 resource types treated as events, with their field paths.
EVENT_KINDS = (
    EventKind("Encounter", ("period", "start"), coding=("class",)),
    EventKind("Observation", ("effectiveDateTime",)),
    EventKind("Procedure", ("performedDateTime",)),
    EventKind("Immunization", ("date",), coding=("vaccineCode", "coding", 0)),
    EventKind("AllergyIntolerance", ("assertedDate",), status="clinicalStatus"),
)


def _resource_field(entry: JsonNode, *path: str | int) -> JsonNode:
    return reduce(getitem, path, entry["resource"])


def _dispatch_by_kind(reader: Callable[[JsonNode, EventKind], Column]) -> Reader:
    """Wrap ``reader`` to use each entry's matching event kind, returning null for non-events."""

    def read_if_kind_matches(entry: JsonNode, kind: EventKind) -> Column:
        matches = _resource_field(entry, "resourceType").equals(
            kind.resource_type, any_case=True
        )
        return when(matches, reader(entry, kind))

    return lambda entry: coalesce(
        *(read_if_kind_matches(entry, kind) for kind in EVENT_KINDS)
    )


def _quantity(entry: JsonNode) -> Column:
    """Return the quantity as a double if it is a JSON number; numeric strings yield null."""
    value = _resource_field(entry, "valueQuantity", "value").value()
    return when(json_kind(value) == "number", value.try_cast("double"))


_FIELDS: dict[str, Reader] = {
    "event_id": lambda entry: entry["fullUrl"].text(),
    "event_type": _dispatch_by_kind(
        lambda entry, kind: lit(kind.resource_type.upper())
    ),
    "event_cd": _dispatch_by_kind(
        lambda entry, kind: _resource_field(entry, *kind.coding, "code").text()
    ),
    "event_desc": _dispatch_by_kind(
        lambda entry, kind: _resource_field(entry, *kind.coding, "display").upper()
    ),
    "event_dt": _dispatch_by_kind(
        lambda entry, kind: _resource_field(entry, *kind.date).date()
    ),
    "event_status": _dispatch_by_kind(
        lambda entry, kind: _resource_field(entry, kind.status).upper()
    ),
    "quantity": _quantity,
    "unit": lambda entry: _resource_field(entry, "valueQuantity", "unit").text(),
}


def clinical_events(bronze: DataFrame) -> DataFrame:
    """Return one row per event entry, without a shuffle.

    Duplicate events and events without a code or patient id are retained.
    """
    events_df = entry_rows(
        bronze, _FIELDS, lambda entry: _FIELDS["event_type"](entry).isNotNull()
    )
    return events_df.select("bundle_id", "entry_pos", "patient_id", *_FIELDS)
