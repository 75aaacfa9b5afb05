"""Jobs that publish masked views and audit masking coverage."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from chartlake.lakehouse import build_for_roles
from chartlake.masking import audits, metadata
from chartlake.masking.catalog import StoredView, ViewCatalog
from chartlake.masking.policies import (
    ADMIN_ROLE,
    PATIENT_BINDINGS,
    PUBLIC_ROLE,
    Masks,
    register_patient_masks,
    template_policy,
)
from chartlake.masking.sessions import replay_reads, audit_disclosures
from chartlake.masking.settings import Binding, MaskSettings
from chartlake.masking.views import (
    describe_masks,
    mask_for_role,
    publish_masked_view,
    read_as,
    read_as_roles,
    count_column_values,
)
from chartlake.models.extract import ClinicalExtract
from chartlake.models.patient_fields import IDENTIFIER_TYPES
from chartlake.models.patients import (
    PATIENT_COLUMNS,
    filter_non_null_patient_ids,
    patients,
)
from chartlake.models.runner import CORE_MODELS, get_model_dtypes
from chartlake.publishing import store_model_views
from chartlake.reports.dashboard import totals_by
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.catalog import Sources, read_bundles
from chartlake.sources.tables import Table
from chartlake.workspace import expiring_steps, new_workspace_path

MASKED_VIEW = "masked_patients"
BIRTH_DATE_BINDING = Binding("patients", "patient_birth_dt", "MASK_HEALTH")


def masked_patients_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    roles: tuple[str, ...] = (ADMIN_ROLE, PUBLIC_ROLE, "ACCOUNTADMIN"),
) -> DataFrame:
    """Write unmasked patient identifiers, publish one masked view, and read it as each role."""
    selected_columns = {"patient_mrn", "patient_drivers_license_num", *PATIENT_BINDINGS}
    columns = [name for name in PATIENT_COLUMNS if name in selected_columns]
    table = Table(spark, target or new_workspace_path(spark, "patients"))
    table.replace(patients(read_bundles(spark, data_dir), columns))
    catalog = ViewCatalog(spark, table.path)
    views = [StoredView(MASKED_VIEW, masks=register_patient_masks())]
    catalog.define(views)
    catalog.open(views)
    return read_as_roles(spark, MASKED_VIEW, roles)


def stored_views_reopen(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    roles: tuple[str, ...] = (ADMIN_ROLE, PUBLIC_ROLE),
    published_at: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Store both silver views and their masks, load more data, and read them from a new session.

    The views are defined when bronze holds the bundles loaded before ``published_at``. The result
    has each patient's SSN, as each role sees it, and their condition row count. It reads from the
    opened views, whose unmasked patient data expires with the caller's ``expiring_steps``.
    """
    bundles = read_bundles(spark, data_dir)
    target = target or new_workspace_path(spark, "views")
    bronze = BronzeTable(spark, f"{target}/bronze")
    with expiring_steps(spark):
        if not ViewCatalog(spark, target).table.exists():
            bronze.adopt(bundles.where(col("loaded_at") < published_at))
            store_model_views(spark, target)
            # The earlier rows are already in bronze, so the next load's scans can skip them.
            bundles = bundles.where(
                (col("loaded_at") >= published_at) | isnull("loaded_at")
            )
        bronze.adopt(bundles)

    reader_session = spark.newSession()
    ViewCatalog(reader_session, target).open()
    condition_counts = reader_session.table("conditions").groupBy("patient_id").count()
    patients_by_role = (
        filter_non_null_patient_ids(read_as_roles(reader_session, "patients", roles))
        .join(condition_counts, "patient_id", "left")
        .withColumn("condition_rows", zeroifnull("count"))
        .select("role_name", "patient_id", "patient_ssn", "condition_rows")
    )
    # A union uses the session of its left side, so this rebinds the result to the caller's session.
    return (
        spark.createDataFrame([], patients_by_role.schema)
        .limit(0)
        .union(patients_by_role)
    )


def masked_patients_preview(
    spark: SparkSession, data_dir: str, role: str = PUBLIC_ROLE, size: int = 5
) -> DataFrame:
    """Return all columns of the first ``size`` patients, masked for ``role``."""
    preview_df = (
        filter_non_null_patient_ids(patients(read_bundles(spark, data_dir)))
        .orderBy("patient_id")
        .limit(size)
    )
    return mask_for_role(preview_df, register_patient_masks(), role)


def masking_policy_registry(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the effective policies and bindings, and list each policy with its column count."""
    sources = Sources(spark, data_dir)
    target = target or new_workspace_path(spark, "policy-registry")
    bindings = Table(spark, f"{target}/bindings").replace(
        metadata.get_effective_bindings(sources.read("policy_bindings"))
    )
    policies = metadata.get_effective_policies(sources.read("policy_statements"))
    policies_with_counts = metadata.with_binding_counts(policies, bindings)
    metadata.merge_policies(policies_with_counts, Table(spark, f"{target}/policies"))
    return policies_with_counts


def policy_driven_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    roles: tuple[str, ...] = (ADMIN_ROLE, "ANALYST"),
    bindings: Sequence[Binding] = (BIRTH_DATE_BINDING,),
) -> DataFrame:
    """Run the pipeline end to end under the stored policies and count the values each role sees.

    Masks come only from the policy tables and the additional ``bindings``. The result has one row
    per role, bound column and visible value.
    """
    target = target or new_workspace_path(spark, "lakehouse")
    masking = MaskSettings(f"{target}/registry", bindings, with_defaults=False)
    masking_policy_registry(spark, data_dir, masking.registry)
    files = Sources(spark, data_dir).read("landing_files")
    value_counts = (
        count_column_values(getattr(lakehouse, view), list(masks)).select(
            lit(role), lit(view), "*"
        )
        for role, lakehouse in build_for_roles(
            spark, files, target, roles, masking=masking
        ).items()
        for view, masks in lakehouse.masks.items()
        if masks
    )
    schema = "role_name string, view_name string, column_name string, value string, row_count long"
    return reduce(
        DataFrame.union, value_counts, spark.createDataFrame([], schema).limit(0)
    )


def masked_view_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of both views with their policies, along with any unmatched bindings."""
    sources = Sources(spark, data_dir)
    views = {name: get_model_dtypes(spark, name) for name in CORE_MODELS}
    statements = sources.read("policy_statements")
    bindings = sources.read("policy_bindings")
    return metadata.describe_views(views, statements, bindings)


def masked_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the patient view: the policy bound to each column and the values it masks."""
    sources = Sources(spark, data_dir)
    unmasked = patients(sources.read("bundles"))
    return describe_masks(
        unmasked,
        {**register_patient_masks(), **_get_active_masks(sources, unmasked.columns)},
    )


def _get_active_masks(sources: Sources, columns: list[str]) -> Masks:
    policies = metadata.get_effective_policies(sources.read("policy_statements"))
    bindings = metadata.get_effective_bindings(sources.read("policy_bindings"))
    return metadata.resolve_view_masks(policies, bindings, "patients", columns)


def masking_by_metadata(
    spark: SparkSession, data_dir: str, role: str = "ANALYST"
) -> DataFrame:
    """Read patient identifiers as ``role``, applying the active masks from the policy tables."""
    sources = Sources(spark, data_dir)
    unmasked = patients(sources.read("bundles"), list(IDENTIFIER_TYPES))
    publish_masked_view(
        unmasked, _get_active_masks(sources, list(IDENTIFIER_TYPES)), MASKED_VIEW
    )
    return read_as(spark, MASKED_VIEW, role)


def masking_template_policy(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "clinical",
    schema: str = "silver",
) -> DataFrame:
    """Mask licence and passport numbers with the schema's template policy, created if absent.

    The policy lives in the registry at ``target``. A later request for the same policy does not
    replace it, even one that would admit PUBLIC.
    """
    policy_table = Table(
        spark, f"{target or new_workspace_path(spark, 'policy-registry')}/policies"
    )
    roles = (ADMIN_ROLE, PUBLIC_ROLE)
    registry = metadata.load_registry(policy_table)
    registry.create(template_policy(database, schema), if_not_exists=True)
    policy = registry.create(
        template_policy(database, schema, roles), if_not_exists=True
    )
    metadata.store_registry(registry, policy_table)

    masked_columns = ["patient_drivers_license_num", "patient_passport_num"]
    unmasked = patients(read_bundles(spark, data_dir), ["patient_mrn", *masked_columns])
    publish_masked_view(
        unmasked, registry.bind(dict.fromkeys(masked_columns, policy.name)), MASKED_VIEW
    )
    return read_as_roles(spark, MASKED_VIEW, roles)


def masked_birthplace_report(
    spark: SparkSession,
    data_dir: str,
    roles: tuple[str, ...] = (ADMIN_ROLE, PUBLIC_ROLE),
) -> DataFrame:
    """Group patients by birth sex and city for each role, applying masks before aggregation."""
    group_columns = ["patient_birth_sex", "patient_birth_city"]
    extract = ClinicalExtract.of(
        read_bundles(spark, data_dir), group_columns, ["condition_cnt"]
    )
    publish_masked_view(extract.patients, register_patient_masks(), MASKED_VIEW)
    patients_by_role = read_as_roles(spark, MASKED_VIEW, roles)
    return totals_by(
        patients_by_role, extract.conditions, ["role_name", *group_columns]
    )


def session_role_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged read of a patient's SSN under the session's active role at that time."""
    sources = Sources(spark, data_dir)
    ssns = patients(sources.read("bundles"), ["patient_ssn"])
    return replay_reads(
        sources.read("session_statements"), ssns, register_patient_masks()
    )


def ssn_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each patient's SSN was disclosed unmasked."""
    sources = Sources(spark, data_dir)
    column = "patient_ssn"
    ssns = patients(sources.read("bundles"), [column])
    return audit_disclosures(
        sources.read("session_statements"),
        ssns,
        column,
        register_patient_masks()[column],
    )


def masked_value_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose masked values leak through unmasked fields."""
    return audits.value_leaks(read_bundles(spark, data_dir))


def masked_view_small_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find k-anonymity violations: unmasked attributes rare enough to re-identify patients."""
    return audits.find_k_anonymity_violations(
        patients(read_bundles(spark, data_dir), audits.QUASI_IDENTIFIERS)
    )
