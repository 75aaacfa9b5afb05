"""Publish the models and reports as stored views or as plain tables masked for a role."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartlake.masking.catalog import StoredView, ViewCatalog
from chartlake.masking.policies import PUBLIC_ROLE, Masks
from chartlake.masking.settings import DEFAULT_MASKS, MaskSettings
from chartlake.masking.views import mask_for_role
from chartlake.models.conditions import CONDITION_COLUMNS
from chartlake.models.extract import ClinicalExtract
from chartlake.models.patient_fields import get_configured_url_set_name
from chartlake.models.patients import PATIENT_COLUMNS
from chartlake.quality.extensions import warn_if_no_urls_match
from chartlake.reports.dashboard import conditions_by_attributes
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.catalog import publish_folder
from chartlake.workspace import expiring_steps

MODEL_COLUMNS = {
    "patients": ("patient_id", *PATIENT_COLUMNS),
    "conditions": (*CONDITION_COLUMNS, "patient_id"),
}
# Maps each gold report to the patient column it groups by.
REPORTS = {"conditions_by_sex": "patient_sex", "conditions_by_city": "patient_city"}


@dataclass(frozen=True)
class ReportingModel:
    """The unmasked patient and condition models and their masks, keyed by model name."""

    models: Mapping[str, DataFrame]
    masks: Mapping[str, Masks]

    @classmethod
    def of(cls, bronze: DataFrame, masks: Mapping[str, Masks]) -> ReportingModel:
        """Extract both models in one pass over ``bronze``, for reuse across roles."""
        warn_if_no_urls_match(bronze)
        extract = ClinicalExtract.of(bronze, PATIENT_COLUMNS, CONDITION_COLUMNS)
        conditions = extract.conditions.select(*MODEL_COLUMNS["conditions"])
        return cls({"patients": extract.patients, "conditions": conditions}, masks)

    def seen_by(self, role: str) -> dict[str, DataFrame]:
        """Return both models masked for ``role``."""
        return {
            name: mask_for_role(df, self.masks[name], role)
            for name, df in self.models.items()
        }


def get_model_masks(spark: SparkSession, masking: MaskSettings) -> dict[str, Masks]:
    """Return the effective masks for each model, keyed by model name."""
    return {
        name: masking.masks_of(spark, name, columns)
        for name, columns in MODEL_COLUMNS.items()
    }


def build_gold_reports(
    patients: DataFrame, conditions: DataFrame
) -> dict[str, DataFrame]:
    """Build both reports, keyed by name. Pass masked models to avoid leaking unmasked values."""
    return dict(
        zip(
            REPORTS, conditions_by_attributes(patients, conditions, [*REPORTS.values()])
        )
    )


def export_tables(
    bronze: DataFrame,
    target: str,
    role: str = PUBLIC_ROLE,
    masking: MaskSettings = DEFAULT_MASKS,
) -> dict[str, DataFrame]:
    """Write both models and both reports for ``role`` as plain Parquet, and read them back.

    Each table is written to ``target/<name>`` and contains only current rows. Previous versions
    move to ``target/_archive`` and retain their original masking, so grant readers access to
    the four table directories only.
    """

    def export(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            name: publish_folder(df, f"{target}/{name}", f"{target}/_archive/{name}")
            for name, df in tables.items()
        }

    spark = bronze.sparkSession
    with expiring_steps(spark):
        models = export(
            ReportingModel.of(bronze, get_model_masks(spark, masking)).seen_by(role)
        )
        return models | export(build_gold_reports(**models))


def store_model_views(
    spark: SparkSession, target: str, masking: MaskSettings = DEFAULT_MASKS
) -> ViewCatalog:
    """Define both models as views over ``target/bronze``, with their masks and extension URLs.

    The views are not materialized, so they reflect the contents of bronze when they are opened.
    """
    warn_if_no_urls_match(BronzeTable(spark, f"{target}/bronze").documents())
    catalog = ViewCatalog(spark, target)
    url_set_name = get_configured_url_set_name(spark)
    catalog.define(
        StoredView(name, "bronze", masks, model=name, urls=url_set_name)
        for name, masks in get_model_masks(spark, masking).items()
    )
    return catalog
