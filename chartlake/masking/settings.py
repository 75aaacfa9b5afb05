"""Configure the sources of masking policies and bindings for a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from chartlake.masking.metadata import load_registry, load_view_masks
from chartlake.masking.policies import Masks, PolicyRegistry, register_patient_masks
from chartlake.sources.tables import Table


class Binding(NamedTuple):
    """Assigns a masking policy to a view column. All three names are case-insensitive."""

    view: str
    column: str
    policy: str


@dataclass(frozen=True)
class MaskSettings:
    """Layered masking configuration, where later layers override earlier ones per column.

    The layers are the default patient masks (``with_defaults``), the policies and bindings stored
    in the ``registry`` directory, and explicit ``bindings``. An unknown policy masks the column to
    null for every role.
    """

    registry: str | None = None
    bindings: Sequence[Binding] = ()
    with_defaults: bool = True

    def masks_of(self, spark: SparkSession, view: str, columns: Sequence[str]) -> Masks:
        """Resolve the policies for a view's ``columns``, omitting columns without one."""
        defaults = register_patient_masks() if self.with_defaults else {}
        layers = [defaults] if view == "patients" else []
        if self.registry:
            layers.append(load_view_masks(spark, self.registry, view, columns))
        overrides = {
            column.upper(): policy
            for bound_view, column, policy in self.bindings
            if bound_view.upper() == view.upper()
        }
        if overrides:
            layers.append(
                PolicyRegistry([*defaults.values(), *self._stored(spark)]).bind(
                    overrides
                )
            )
        masks = {
            column.upper(): policy
            for layer in layers
            for column, policy in layer.items()
        }
        return {
            column: masks[column.upper()]
            for column in columns
            if column.upper() in masks
        }

    def _stored(self, spark: SparkSession) -> PolicyRegistry:
        if not self.registry:
            return PolicyRegistry()
        return load_registry(Table(spark, f"{self.registry}/policies"))


DEFAULT_MASKS = MaskSettings()
