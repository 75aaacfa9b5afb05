"""Persist view definitions alongside their tables so later sessions can recreate the views."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import astuple, dataclass, field

import pyarrow as pa
from pyspark.sql import SparkSession

from chartlake.masking.policies import MaskingPolicy, Masks
from chartlake.masking.views import publish_masked_files, publish_masked_view
from chartlake.models.patient_fields import URLS_SETTING
from chartlake.models.runner import MODELS
from chartlake.session import session_settings
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.catalog import publish_view
from chartlake.sources.tables import Table

_SCHEMA = "name string, location string, masks string, model string, urls string"


@dataclass(frozen=True)
class StoredView:
    """A view over the table or Parquet directory at ``location``, relative to the target.

    If ``model`` is set, ``location`` is a bronze table and the view applies that silver model to
    its documents, using the extension URL set named by ``urls``.
    """

    name: str
    location: str = ""
    masks: Masks = field(default_factory=dict)
    model: str = ""
    urls: str = ""


class ViewCatalog:
    """Persistent catalog of the view definitions for a target directory."""

    def __init__(self, spark: SparkSession, target: str):
        self.table = Table(spark, f"{target}/_views", _SCHEMA)
        self._target = target

    def define(self, views: Iterable[StoredView], label: str = "") -> None:
        """Upsert view definitions by name, unless ``label`` has already been committed."""
        views_by_name = {view.name: view for view in (*self.views(), *views)}
        rows = [
            {**vars(view), "masks": json.dumps(dict(view.masks), default=astuple)}
            for view in views_by_name.values()
        ]
        definitions = self.table.spark.createDataFrame(pa.Table.from_pylist(rows))
        self.table.replace(definitions.coalesce(1), label)

    def views(self) -> list[StoredView]:
        """Return the stored view definitions, which are few enough to collect to the driver."""
        rows = self.table.read().fillna("").collect() if self.table.exists() else []
        return [
            StoredView(**row.asDict() | {"masks": _deserialize_masks(row.masks)})
            for row in rows
        ]

    def open(self, views: Iterable[StoredView] | None = None) -> None:
        """Publish ``views`` (default: all stored views) over their tables' current snapshots.

        Call again to pick up later loads. Masked models are materialized eagerly to the shared
        directory, because dynamic masking would otherwise require an unmasked base view.
        """
        spark = self.table.spark
        for view in self.views() if views is None else views:
            table_path = f"{self._target}/{view.location}"
            if view.model:
                _open_model(BronzeTable(spark, table_path), view)
            else:
                commits = Table(spark, table_path).commits()
                data_path = commits[-1].path if commits else table_path
                publish_masked_files(spark, data_path, view.masks, view.name)


def _open_model(bronze: BronzeTable, view: StoredView) -> None:
    with session_settings(bronze.table.spark, {URLS_SETTING: view.urls}):
        df = MODELS[view.model](bronze.documents())
    if view.masks:
        publish_masked_view(df, view.masks, view.name)
    else:
        publish_view(df, view.name)


def _deserialize_masks(masks_json: str) -> Masks:
    return {
        column: MaskingPolicy(name, tuple(roles), replacement)
        for column, (name, roles, replacement) in json.loads(masks_json).items()
    }
