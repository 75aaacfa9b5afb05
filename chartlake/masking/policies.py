"""Masking policies and a registry for looking them up by name.

Masking applies only to query results and does not protect the underlying storage. Users with
direct storage access should be given only a table that is already masked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

# The role that sees unmasked values, the default role, and the placeholders for masked values.
ADMIN_ROLE = "SYSADMIN"
PUBLIC_ROLE = "PUBLIC"
PII_REPLACEMENT = "***PII MASKED***"
TEMPLATE_REPLACEMENT = "***MASKED***"


@dataclass(frozen=True)
class MaskingPolicy:
    """Masks values, including nulls, with ``replacement`` for roles not in ``allowed_roles``.

    Role names must match exactly, and there is no role inheritance.
    """

    name: str
    allowed_roles: tuple[str, ...]
    replacement: str | None


PII_POLICY = MaskingPolicy("mask_pii", (ADMIN_ROLE,), PII_REPLACEMENT)
HEALTH_DATA_POLICY = MaskingPolicy("mask_health_data", (ADMIN_ROLE,), PII_REPLACEMENT)

# Patient columns that are masked by default, mapped to their policy names.
PATIENT_BINDINGS = {
    "patient_ssn": PII_POLICY.name,
    "patient_birth_sex": HEALTH_DATA_POLICY.name,
    "patient_birth_city": HEALTH_DATA_POLICY.name,
}

Masks = Mapping[str, MaskingPolicy]


def template_policy(
    database: str, schema: str, allowed_roles: Sequence[str] = (ADMIN_ROLE,)
) -> MaskingPolicy:
    """Build a schema-scoped copy of the standard policy for direct identifiers."""
    name = f"{database}.{schema}.mask_identifier"
    return MaskingPolicy(name, tuple(allowed_roles), TEMPLATE_REPLACEMENT)


class PolicyRegistry:
    """Registry of masking policies, keyed by case-insensitive name."""

    def __init__(self, policies: Iterable[MaskingPolicy] = ()):
        self._policies: dict[str, MaskingPolicy] = {}
        for policy in policies:
            self.create(policy)

    def __iter__(self) -> Iterator[MaskingPolicy]:
        return iter(self._policies.values())

    def create(
        self, policy: MaskingPolicy, if_not_exists: bool = False
    ) -> MaskingPolicy:
        """Create or replace a policy and return the effective one.

        With ``if_not_exists``, an existing policy is left unchanged.
        """
        key = policy.name.upper()
        if not (if_not_exists and key in self._policies):
            self._policies[key] = policy
        return self._policies[key]

    def bind(self, bindings: Mapping[str, str]) -> Masks:
        """Resolve each column's policy name. An unknown policy masks to null for every role."""
        return {
            column: self._policies.get(name.upper(), MaskingPolicy(name, (), None))
            for column, name in bindings.items()
        }


def register_patient_masks(registry: PolicyRegistry | None = None) -> Masks:
    """Create or replace the two default policies and bind them to the patient columns."""
    registry = PolicyRegistry() if registry is None else registry
    registry.create(PII_POLICY)
    registry.create(HEALTH_DATA_POLICY)
    return registry.bind(PATIENT_BINDINGS)
