"""Restartable end-to-end pipeline from staged files to reports."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartlake.masking.catalog import StoredView, ViewCatalog
from chartlake.masking.policies import PUBLIC_ROLE, Masks
from chartlake.masking.settings import DEFAULT_MASKS, MaskSettings
from chartlake.publishing import (
    MODEL_COLUMNS,
    REPORTS,
    ReportingModel,
    build_gold_reports,
    get_model_masks,
)
from chartlake.quality.dates import date_failures, require_valid_dates
from chartlake.sources.bronze import UPLOAD_KEYS, BronzeTable
from chartlake.sources.catalog import publish_folder, publish_view
from chartlake.sources.json_format import STRICT, JsonFormat
from chartlake.sources.tables import Table
from chartlake.workspace import expiring_steps


class RoleMismatch(Exception):
    """Raised when the target was built for another role and holds that role's patient data."""


@dataclass(frozen=True)
class Lakehouse:
    """The persisted output tables of a run for one role, and the masks of its models."""

    bronze: DataFrame
    skipped_files: DataFrame
    patients: DataFrame
    conditions: DataFrame
    conditions_by_sex: DataFrame
    conditions_by_city: DataFrame
    masks: Mapping[str, Masks]


def build_lakehouse(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    role: str = PUBLIC_ROLE,
    file_format: JsonFormat = STRICT,
    strict_dates: bool = False,
    masking: MaskSettings = DEFAULT_MASKS,
) -> Lakehouse:
    """Ingest a directory or DataFrame of uploads, then rebuild both models and both reports.

    All layers except bronze are masked for ``role`` according to ``masking`` before being stored
    and published, and a target is permanently bound to one role. Uploads already in bronze are
    skipped, so a run can be retried after a failure at any point. With ``strict_dates``, an invalid
    date fails the run before any model is modified.
    """
    return _build(
        spark, source, target, {role: target}, file_format, strict_dates, masking
    )[role]


def build_for_roles(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    roles: Sequence[str],
    file_format: JsonFormat = STRICT,
    strict_dates: bool = False,
    masking: MaskSettings = DEFAULT_MASKS,
) -> dict[str, Lakehouse]:
    """Build a lakehouse for each role with a single load and a single pass over the documents.

    Each role's tables and views are stored in ``target/roles/<role>``, so access can be granted
    per role. The last role's views remain registered in the session. See ``build_lakehouse``.
    """
    if invalid_roles := [role for role in roles if not re.fullmatch(r"[\w-]+", role)]:
        raise ValueError(
            f"a role's folder may hold only letters, digits, _ and -: {invalid_roles}"
        )
    role_paths = {role: f"{target}/roles/{role}" for role in roles}
    return _build(spark, source, target, role_paths, file_format, strict_dates, masking)


def _build(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    role_paths: Mapping[str, str],
    file_format: JsonFormat,
    strict_dates: bool,
    masking: MaskSettings,
) -> dict[str, Lakehouse]:
    for role, path in role_paths.items():
        _register_role_views(spark, path, role)
    masks = get_model_masks(spark, masking)

    bronze = BronzeTable(spark, f"{target}/bronze")
    with expiring_steps(spark):
        files = bronze.uploads_in(source) if isinstance(source, str) else source
        bronze.load_new(files, file_format, identity=UPLOAD_KEYS)
        documents = bronze.documents()
        skipped_files = bronze.quarantine()
        if strict_dates:
            require_valid_dates(date_failures(documents))

        model = ReportingModel.of(documents, masks)
        lakehouses = {}
        for role, path in role_paths.items():
            tables = _publish(spark, model.seen_by(role), path)
            lakehouses[role] = Lakehouse(
                documents, skipped_files, **tables, masks=masks
            )
    return lakehouses


def _publish(
    spark: SparkSession, models: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Write the masked models and their reports, and publish each as a view of the same name."""
    tables = {
        name: Table(spark, f"{path}/silver/{name}").replace(df)
        for name, df in models.items()
    }
    for name, df in build_gold_reports(**tables).items():
        tables[name] = publish_folder(
            df, f"{path}/gold/{name}", f"{path}/archive/{name}"
        )
    return {name: publish_view(df, name) for name, df in tables.items()}


def _register_role_views(spark: SparkSession, target: str, role: str) -> None:
    """Register the target's views under the role's label; raise if it belongs to another role."""
    catalog = ViewCatalog(spark, target)
    label = f"role-{role.encode().hex()}"
    if catalog.table.exists() and not catalog.table.has(label):
        raise RoleMismatch(
            f"{target} was built for another role than {role}; use a new target"
        )
    layers = {"silver": MODEL_COLUMNS, "gold": REPORTS}
    views = [
        StoredView(name, f"{layer}/{name}")
        for layer in layers
        for name in layers[layer]
    ]
    catalog.define(views, label)
