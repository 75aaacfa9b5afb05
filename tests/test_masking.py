"""Tests for masking policies, roles and masked views. All identifiers are synthetic."""

from datetime import date

import pytest

from chartlake.masking import metadata, policies, views
from chartlake.masking.catalog import ViewCatalog
from chartlake.masking.policies import MaskingPolicy, PolicyRegistry, template_policy
from chartlake.plans import masking
from chartlake.sources.tables import Table
from chartlake.workspace import materialize
from tests.compare import assert_same_rows


@pytest.fixture
def people(spark):
    return spark.sql("FROM VALUES (1, '000-11'), (2, NULL) AS people(id, ssn) SELECT *")


@pytest.mark.parametrize(
    ("policy", "replacement"),
    [
        (policies.PII_POLICY, "***PII MASKED***"),
        (policies.HEALTH_DATA_POLICY, "***PII MASKED***"),
        (template_policy("db", "schema"), "***MASKED***"),
    ],
)
def test_values_and_nulls_are_masked_unless_role_matches_exactly(
    people, policy, replacement
):
    assert_same_rows(views.mask_for_role(people, {"SSN": policy}, "SYSADMIN"), people)
    for role in ("PUBLIC", "ACCOUNTADMIN", "sysadmin", "SYSADMIN ", "x' OR 'SYSADMIN"):
        masked_df = views.mask_for_role(people, {"SSN": policy}, role)
        assert_same_rows(masked_df, [(1, replacement), (2, replacement)])


def test_masked_view_uses_current_session_role(spark, people):
    def count_matches():
        return spark.sql("SELECT id FROM people WHERE ssn = '000-11'").count()

    views.publish_masked_view(people, {"ssn": policies.PII_POLICY}, "people")
    assert count_matches() == 0
    views.use_role(spark, "SYSADMIN")
    assert count_matches() == 1
    views.use_role(spark, "ACCOUNTADMIN")
    assert count_matches() == 0
    assert_same_rows(materialize(views.read_as(spark, "people", "SYSADMIN")), people)
    assert count_matches() == 0


def test_non_string_column_is_masked_as_typed_null(spark):
    df = spark.createDataFrame([(date(1980, 1, 2),)], "born date")
    masks = {"born": policies.HEALTH_DATA_POLICY}
    for role, expected in (("SYSADMIN", date(1980, 1, 2)), ("PUBLIC", None)):
        result_df = views.mask_for_role(df, masks, role)
        assert (result_df.dtypes, result_df.first().born) == (df.dtypes, expected)


def test_registry_replaces_policy_unless_if_not_exists_is_set():
    permissive_policy = MaskingPolicy(policies.PII_POLICY.name.upper(), ("PUBLIC",), "")
    registry = PolicyRegistry([permissive_policy])
    assert registry.create(policies.PII_POLICY, if_not_exists=True) == permissive_policy
    assert (
        policies.register_patient_masks(registry)["patient_ssn"] == policies.PII_POLICY
    )


def test_each_schema_has_its_own_template_policy():
    registry = PolicyRegistry([template_policy("db", "one")])
    for schema, expected_roles in (("ONE", ("SYSADMIN",)), ("two", ("PUBLIC",))):
        policy = template_policy("db", schema, ["PUBLIC"])
        assert (
            registry.create(policy, if_not_exists=True).allowed_roles == expected_roles
        )


def test_unknown_policy_masks_column_for_all_roles(people):
    masks = PolicyRegistry().bind({"ssn": "retired"})
    assert_same_rows(
        views.mask_for_role(people, masks, "SYSADMIN"), [(1, None), (2, None)]
    )


def test_stored_patients_stay_unmasked(spark, odd_dir, tmp_path):
    result_df = masking.masked_patients_publish(spark, odd_dir, str(tmp_path))
    unmasked_df = result_df.where("role_name = 'SYSADMIN'").drop("role_name")
    assert_same_rows(Table(spark, str(tmp_path)).read(), unmasked_df)


def test_view_masks_are_resolved_from_stored_registry(spark, odd_dir, tmp_path):
    masking.masking_policy_registry(spark, odd_dir, str(tmp_path))
    registry_dfs = [
        Table(spark, f"{tmp_path}/{name}").read() for name in ("policies", "bindings")
    ]
    columns = ["patient_mrn", "patient_drivers_license_num", "patient_passport_num"]
    assert metadata.resolve_view_masks(*registry_dfs, "patients", columns) == {
        "PATIENT_MRN": MaskingPolicy("OPEN", ("ANALYST", "b"), "?"),
        "PATIENT_PASSPORT_NUM": MaskingPolicy("RETIRED", (), None),
    }


def test_template_does_not_overwrite_stored_policy_with_same_name(
    spark, odd_dir, tmp_path
):
    masking.masking_policy_registry(spark, odd_dir, str(tmp_path))
    table = Table(spark, f"{tmp_path}/policies")
    registry = metadata.load_registry(table)
    registry.create(
        MaskingPolicy(template_policy("db", "main").name.upper(), (), "closed")
    )
    metadata.store_registry(registry, table)

    result_df = masking.masking_template_policy(
        spark, odd_dir, str(tmp_path), "db", "main"
    )
    assert_same_rows(result_df.select("patient_passport_num").distinct(), [("closed",)])
    assert (
        set(metadata.load_registry(table)) == set(registry) and len(set(registry)) == 4
    )


def test_new_session_restores_masked_view_without_exposing_unmasked_view(
    spark, odd_dir, tmp_path
):
    writer_session = spark.newSession()
    reader_session = spark.newSession()
    masking.masked_patients_publish(writer_session, odd_dir, str(tmp_path))
    ViewCatalog(reader_session, str(tmp_path)).open()
    for session in (writer_session, reader_session):
        temp_views = [
            table.name for table in session.catalog.listTables() if table.isTemporary
        ]
        assert temp_views == [masking.MASKED_VIEW]
        assert "ssn-of" not in str(
            session.table(temp_views[0]).select("patient_ssn").collect()
        )
    assert "ssn-of" in str(
        views.read_as(reader_session, masking.MASKED_VIEW, "SYSADMIN").collect()
    )


def test_registry_jobs_preserve_each_others_policies(spark, odd_dir, tmp_path):
    jobs = [masking.masking_policy_registry, masking.masking_template_policy]
    template_row = (
        "CLINICAL.SILVER.MASK_IDENTIFIER",
        None,
        ["SYSADMIN"],
        "***MASKED***",
        None,
    )
    expected = [
        *masking.masking_policy_registry(spark, odd_dir).collect(),
        template_row,
    ]
    for ordered_jobs, target in (
        (jobs, f"{tmp_path}/a"),
        (jobs[::-1], f"{tmp_path}/b"),
    ):
        for job in ordered_jobs:
            job(spark, odd_dir, target)
        assert_same_rows(Table(spark, f"{target}/policies").read(), expected)


def test_each_column_is_described_with_its_policy(spark, people, odd_dir):
    assert_same_rows(
        views.describe_masks(people, {"SSN": policies.PII_POLICY}),
        [
            ("id", "int", None, None, None, 2),
            ("ssn", "string", "mask_pii", ["SYSADMIN"], "***PII MASKED***", 1),
        ],
    )
    columns_df = masking.masked_view_columns(spark, odd_dir)
    policy_by_column = dict(columns_df.select("column_name", "policy_name").collect())
    assert len(policy_by_column) == 33 and policy_by_column["patient_mrn"] == "OPEN"
