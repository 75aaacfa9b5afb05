"""Test multi-role runs, stored views and exports. All patient data is synthetic."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from chartlake import workspace
from chartlake.lakehouse import build_for_roles
from chartlake.masking.catalog import ViewCatalog
from chartlake.masking.policies import PII_REPLACEMENT
from chartlake.masking.settings import Binding, MaskSettings
from chartlake.masking.views import use_role
from chartlake.models.patient_fields import STU3_URLS, URLS_SETTING
from chartlake.models.runner import get_model_dtypes
from chartlake.plans import masking, sql
from chartlake.publishing import export_tables, store_model_views
from chartlake.session import session_settings
from chartlake.sources.bronze import BronzeTable
from tests.builders import (
    bronze_from_texts,
    bundle,
    bundle_row,
    condition,
    day,
    file_row,
    patient,
    write_tables,
)
from tests.compare import assert_same_rows, run_query, run_sql
from tests.plain_loader import load_bundle_rows


def test_stored_masking_policies_are_applied_per_role(spark, data_dir, tmp_path):
    bundles_dir = write_tables(tmp_path, bundles=load_bundle_rows(data_dir))
    active_policy_rows = run_query(
        "SELECT policy_name, allowed_roles, replacement FROM policies", data_dir
    )
    policies = {
        name: (roles or [], replacement)
        for name, roles, replacement in active_policy_rows
    }
    bindings = {
        (view, column): name
        for view, column, name in run_query("FROM bindings", data_dir)
    }
    bindings["patients", "patient_birth_dt"] = "MASK_HEALTH"

    expected = []
    for view in ("patients", "conditions"):
        unmasked = run_sql(sql.load_statements()[f"silver_{view}"], bundles_dir)
        for column in (
            name for name in unmasked.column_names if bindings.get((view, name))
        ):
            allowed_roles, replacement = policies.get(
                bindings[view, column], ([], None)
            )
            unmasked_counts = Counter(unmasked[column].cast("string").to_pylist())
            masked_counts = {
                (
                    replacement if unmasked[column].type == "string" else None
                ): unmasked.num_rows
            }
            for role in ("SYSADMIN", "ANALYST"):
                visible_counts = (
                    unmasked_counts if role in allowed_roles else masked_counts
                )
                expected += [
                    (role, view, column, *value_count)
                    for value_count in visible_counts.items()
                ]
    assert_same_rows(masking.policy_driven_run(spark, data_dir), expected)


def test_unmasked_values_do_not_leak_between_role_runs(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        landing_files=[file_row(1, bundle(patient("p"), condition("c", "1")))],
        policy_statements=[(1, day(1), "place", "replace", ["SYSADMIN"], "somewhere")],
        policy_bindings=[(1, day(1), "Patients", "PATIENT_CITY", "Place")],
    )
    extra_bindings = [Binding("PATIENTS", "patient_latitude", "place")]
    for role, city, latitude in (
        ("SYSADMIN", "ALBY", "1.5"),
        ("ANALYST", "somewhere", None),
    ):
        result_df = masking.policy_driven_run(
            spark, source_dir, f"{tmp_path}/lake", (role,), extra_bindings
        )
        assert_same_rows(
            result_df.select("column_name", "value", "row_count"),
            [("patient_city", city, 1), ("patient_latitude", latitude, 1)],
        )
        report = pq.read_table(tmp_path / f"lake/roles/{role}/gold/conditions_by_city")
        for actual in (report, spark.table("conditions_by_city")):
            assert_same_rows(actual, [(city, "ACHE 1", 1)])


def test_rejects_path_traversal_in_role_name(spark, tmp_path):
    with pytest.raises(ValueError, match="role's folder"):
        build_for_roles(spark, str(tmp_path), f"{tmp_path}/lake", ["../PUBLIC"])


def test_stored_views_preserve_masks_and_urls_and_include_later_loads(spark, tmp_path):
    birthplace = {"url": STU3_URLS.birth_place, "valueAddress": {"city": "Zed"}}
    bundles = [
        bundle(patient(name, extension=[birthplace]), condition("c", "1"))
        for name in "pq"
    ]
    bronze = BronzeTable(spark, f"{tmp_path}/bronze")
    bronze.adopt(bronze_from_texts(spark, bundles[0]))
    mask_settings = MaskSettings(
        bindings=[Binding("conditions", "onset_dttm", "mask_health_data")]
    )
    with session_settings(spark, {URLS_SETTING: "stu3"}):
        store_model_views(spark, str(tmp_path), mask_settings)
    bronze.adopt(bronze_from_texts(spark, *bundles))

    new_session = spark.newSession()
    ViewCatalog(new_session, str(tmp_path)).open()
    view_names = sorted(
        table.name for table in new_session.catalog.listTables() if table.isTemporary
    )
    assert view_names == ["conditions", "patients"]
    assert all(
        new_session.table(name).dtypes == get_model_dtypes(spark, name)
        for name in view_names
    )
    query = """SELECT patient_id, patient_birth_city, onset_dttm
        FROM patients JOIN conditions USING (patient_id)"""
    assert_same_rows(
        new_session.sql(query), [(name, PII_REPLACEMENT, None) for name in "pq"]
    )
    use_role(new_session, "SYSADMIN")
    assert_same_rows(
        new_session.sql(query), [(name, "ZED", date(2021, 3, 4)) for name in "pq"]
    )


def build_expected_role_reads(**condition_counts):
    return [
        (role, patient_id, ssn, count)
        for patient_id, count in condition_counts.items()
        for role, ssn in (
            ("SYSADMIN", f"ssn-of-{patient_id}"),
            ("PUBLIC", PII_REPLACEMENT),
        )
    ]


def test_stored_view_loads_push_down_load_time_filters(spark, tmp_path, written_plans):
    bundle_json = bundle(patient("p"), condition("c", "1"))
    source_dir = write_tables(
        tmp_path,
        bundles=[bundle_row(1, bundle_json, 0), bundle_row(2, bundle_json, 300)],
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert_same_rows(
            masking.stored_views_reopen(spark, source_dir),
            build_expected_role_reads(p=2),
        )

    plans = "".join(written_plans)
    first_filters, second_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema: .*json_string:string", plans
    )
    assert "LessThan(loaded_at" in first_filters
    assert "GreaterThanOrEqual(loaded_at" in second_filters


def test_stored_views_handle_edge_cases_and_backfill_on_rerun(spark, tmp_path):
    def make_row(bundle_id, patient_id, loaded_at):
        bundle_json = patient_id and bundle(patient(patient_id), condition("c", "1"))
        return bundle_id, "a.json", day(0), loaded_at, bundle_json

    def run_job(rows):
        source_dir = write_tables(tmp_path, bundles=rows)
        return masking.stored_views_reopen(
            spark, source_dir, f"{tmp_path}/lake", published_at=day(5)
        )

    early_rows = [make_row(1, "twice", day(1))] * 2 + [
        make_row(None, "no_id", day(1)),
        make_row(2, None, day(1)),
    ]
    later_rows = [
        make_row(3, "on_the_dot", day(5)),
        make_row(4, "undated", None),
        *[make_row(5, "late", day(9))] * 2,
    ]
    skipped_rows = [
        make_row(1, "known_id", day(9)),
        make_row(None, "late_without_id", day(9)),
    ]
    rows = early_rows + later_rows + skipped_rows
    expected = build_expected_role_reads(twice=2, no_id=1)
    expected += build_expected_role_reads(on_the_dot=1, undated=1, late=2)
    assert_same_rows(run_job(rows), expected)
    assert_same_rows(
        run_job([*rows, make_row(6, "backdated", day(1))]),
        expected + build_expected_role_reads(backdated=1),
    )


def test_role_reads_from_stored_views_are_not_materialized(
    spark, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    bundle_json = bundle(patient("p"), condition("c", "1"))
    source_dir = write_tables(tmp_path, bundles=[bundle_row(1, bundle_json)])

    with workspace.expiring_steps(spark):
        result_df = masking.stored_views_reopen(spark, source_dir, f"{tmp_path}/lake")
        assert [
            len(pq.ParquetDataset(step_dir).schema) for step_dir in shared_dir.iterdir()
        ] == [33]
        assert result_df.sparkSession is spark
        for role in ("SYSADMIN", "PUBLIC"):
            use_role(spark, role)
            assert_same_rows(result_df.select("*"), build_expected_role_reads(p=1))
    assert list(shared_dir.iterdir()) == []


def test_adopt_rejects_bundle_exceeding_parser_depth_limit(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="over 1000 levels"):
        bronze.adopt(bronze_from_texts(spark, "[" * 1200 + "]" * 1200))
    assert not bronze.table.exists()


def test_external_parquet_reader_sees_only_latest_export(spark, tmp_path):
    export_tables(
        bronze_from_texts(spark, bundle(patient("p"), condition("c", "1"))),
        str(tmp_path),
    )
    export_tables(
        bronze_from_texts(spark, bundle(patient("q"), condition("d", "2"))),
        str(tmp_path),
    )
    columns = ["patient_id", "patient_ssn", "patient_birth_sex", "patient_birth_city"]
    patients, conditions = (
        pq.read_table(tmp_path / name) for name in ("patients", "conditions")
    )
    assert (patients.num_columns, conditions.num_columns) == (33, 11)
    assert_same_rows(patients.select(columns), [("q", *[PII_REPLACEMENT] * 3)])
    assert_same_rows(conditions.select(["patient_id", "condition_id"]), [("q", "d")])
    assert_same_rows(
        pq.read_table(tmp_path / "conditions_by_sex"), [("FEMALE", "ACHE 2", 1)]
    )
