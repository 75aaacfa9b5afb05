"""Extract patients and conditions in a single pass over the documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartlake.models.bundles import LOAD_COLUMNS, entry_rows, is_condition, is_record
from chartlake.models.conditions import condition_fields, explode_codings
from chartlake.models.patient_fields import get_configured_urls
from chartlake.models.patients import merge_records, get_record_readers
from chartlake.workspace import materialize

_ENTRY_COLUMNS = (*LOAD_COLUMNS, "entry_pos", "patient_id")


def extract_clinical_entries(
    bronze: DataFrame, patient_columns: Sequence[str], condition_columns: Sequence[str]
) -> DataFrame:
    """Return patient records and condition entries, flagged ``is_record`` and ``is_condition``."""
    readers = {
        "is_record": is_record,
        "is_condition": is_condition,
        **get_record_readers(patient_columns, get_configured_urls(bronze.sparkSession)),
        **condition_fields(condition_columns),
    }
    return entry_rows(bronze, readers).where("is_record OR is_condition")


@dataclass(frozen=True)
class ClinicalExtract:
    """The patient and condition columns that a job needs, parsed once and materialized.

    Parsing dominates the cost of a report, and the extract is much smaller than the raw JSON.
    """

    records: DataFrame
    condition_entries: DataFrame

    @classmethod
    def of(
        cls,
        bronze: DataFrame,
        patient_columns: Sequence[str],
        condition_columns: Sequence[str],
    ) -> ClinicalExtract:
        """Build and materialize the extract in a single pass over ``bronze``."""
        df = materialize(
            extract_clinical_entries(bronze, patient_columns, condition_columns)
        )
        return cls(
            df.where("is_record").select(*_ENTRY_COLUMNS, *patient_columns),
            df.where("is_condition").select(
                *_ENTRY_COLUMNS, *condition_fields(condition_columns)
            ),
        )

    @property
    def patients(self) -> DataFrame:
        """The extracted columns of the patient model."""
        return merge_records(self.records)

    @property
    def conditions(self) -> DataFrame:
        """The extracted columns of the condition model; at least one must be coding-level."""
        return explode_codings(self.condition_entries)
