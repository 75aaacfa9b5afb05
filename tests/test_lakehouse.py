"""End-to-end tests of the pipeline from landing files to reports, via the Python API and CLI."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartlake import cli
from chartlake.lakehouse import RoleMismatch, build_lakehouse
from chartlake.models.patient_fields import STU3_URLS
from chartlake.plans import masking, reports
from chartlake.reports.dashboard import DuplicatePatientError, join_patient_conditions
from chartlake.sources.tables import Table
from tests.builders import address, bundle, condition, day, patient, write_tables
from tests.compare import assert_same_rows, run_query, run_job_sql
from tests.plain_loader import load_bundle_rows

COMBINED_REPORTS_SQL = """
SELECT report, group_value, condition_desc, count(*)
FROM (
    SELECT unnest(['by_sex', 'by_city']) AS report, unnest([sex, city]) AS group_value,
        condition_desc
    FROM known_patients JOIN codings USING (patient_id)
)
GROUP BY ALL
"""


@pytest.fixture
def landing(tmp_path) -> str:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "p.json").write_text(
        bundle(patient("p", birthDate="1980"), condition("c", "1"))
    )
    (landing_dir / "cut.json").write_text("{")
    return str(landing_dir)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda cores, settings: spark)

    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_reports_count_every_loaded_file_once_across_restarts(
    spark, data_dir, tmp_path
):
    expected = run_query(
        COMBINED_REPORTS_SQL, write_tables(tmp_path, bundles=load_bundle_rows(data_dir))
    )
    for _ in range(2):
        assert_same_rows(
            reports.files_to_report_run(spark, data_dir, f"{tmp_path}/lake"), expected
        )


@pytest.mark.parametrize(
    ("role", "shown"),
    [("PUBLIC", ("***PII MASKED***",) * 3), ("SYSADMIN", ("ssn-of-p", "FEMALE", None))],
)
def test_published_patients_are_masked_by_role(spark, landing, tmp_path, role, shown):
    lakehouse = build_lakehouse(spark, landing, f"{tmp_path}/lake", role)
    stored_df = Table(spark, f"{tmp_path}/lake/silver/patients").read()
    for patients_df in (spark.table("patients"), stored_df):
        assert_same_rows(
            patients_df.select(
                "patient_ssn", "patient_birth_sex", "patient_birth_city"
            ),
            [shown],
        )
    assert_same_rows(
        lakehouse.skipped_files.select("file_name", "reason"),
        [("cut.json", "MALFORMED")],
    )
    assert_same_rows(lakehouse.conditions_by_city, [("ALBY", "ACHE 1", 1)])


def test_list_load_models_and_watch_commands(command, landing, tmp_path):
    bronze_dir = tmp_path / "bronze"
    assert "p.json" in command("list", landing)[1]
    exit_code, output = command("load", landing, bronze_dir, "--on-error", "abort")
    assert exit_code == 1 and "cut.json" in output and not bronze_dir.exists()
    assert (
        "ALREADY_LOADED"
        not in command("load", landing, bronze_dir, "--strip-null-values")[1]
    )
    assert "ALREADY_LOADED" in command("load", landing, bronze_dir)[1]
    assert "33" in command("models", "patients", "--bundles", bronze_dir)[1]
    assert "SKIPPED" in command("watch", landing, tmp_path / "streamed")[1]


def test_run_command_fails_on_invalid_dates_only_in_strict_mode(
    command, landing, tmp_path
):
    exit_code, output = command("run", landing, tmp_path / "lake", "--strict-dates")
    assert (
        exit_code == 1
        and "birthDate" in output
        and not (tmp_path / "lake/silver").exists()
    )
    exit_code, output = command("run", landing, tmp_path / "lake")
    assert exit_code == 0 and "ACHE 1" in output


def test_job_command_reads_bronze_table_with_stu3_urls(command, tmp_path):
    birthplace = {"url": STU3_URLS.birth_place, "valueAddress": {"city": "Zed"}}
    (tmp_path / "p.json").write_text(bundle(patient("p", extension=[birthplace])))
    command("load", tmp_path / "p.json", tmp_path / "bronze")
    job_args = [
        "job",
        "masked_birthplace_report",
        tmp_path,
        "--bundles",
        tmp_path / "bronze",
    ]
    assert "ZED" in command(*job_args, "--urls", "stu3")[1]
    assert "ZED" not in command(*job_args)[1]


def test_job_command_writes_its_result(spark, command, odd_dir, tmp_path):
    assert "layer_reconciliation" in command("jobs")[1]
    assert (
        command("job", "layer_reconciliation", odd_dir, "--output", tmp_path / "out")[0]
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df, run_job_sql("layer_reconciliation", odd_dir))
    with pytest.raises(SystemExit):
        command("job", "layer_reconciliation", odd_dir, "--target", tmp_path)


def test_later_load_from_moved_directory_keeps_first_patient_record(
    spark, landing, tmp_path
):
    build_lakehouse(spark, landing, f"{tmp_path}/lake")
    moved_dir = Path(shutil.copytree(landing, tmp_path / "moved"))
    for i in range(6):
        (moved_dir / f"{i}.json").write_text(
            bundle(patient("p", address=[address("Later")]))
        )
        os.utime(moved_dir / f"{i}.json", (0, 0))

    lakehouse = build_lakehouse(spark, str(moved_dir), f"{tmp_path}/lake")
    assert (lakehouse.bronze.count(), lakehouse.skipped_files.count()) == (7, 1)
    report = pq.read_table(tmp_path / "lake/gold/conditions_by_city")
    assert_same_rows(report, [("ALBY", "ACHE 1", 1)])


def test_run_applies_stored_policies_and_rejects_role_mismatch(
    spark, command, landing, tmp_path
):
    source_dir = write_tables(
        tmp_path,
        policy_statements=[(1, day(1), "dates", "replace", ["SYSADMIN"], "some day")],
        policy_bindings=[
            (1, day(1), "patients", "patient_birth_dt", "dates"),
            (2, day(1), "patients", "patient_deceased_ind", "dates"),
        ],
    )
    Path(landing, "q.json").write_text(bundle(patient("q", birthDate="1975-05-06")))
    masking.masking_policy_registry(spark, source_dir, f"{tmp_path}/registry")
    assert (
        command("run", landing, tmp_path / "lake", "--registry", tmp_path / "registry")[
            0
        ]
        == 0
    )
    spark.catalog.dropTempView("patients")
    output = command("view", tmp_path / "lake", "patients")[1]
    assert (
        "some day" in output and "ssn-of-p" not in output and "1975-05-06" not in output
    )
    with pytest.raises(RoleMismatch):
        build_lakehouse(spark, landing, f"{tmp_path}/lake", "SYSADMIN")


def test_sync_publish_and_export_commands(command, landing, tmp_path):
    lake_dir = tmp_path / "lake"
    bind_args = ["--bind", "patients", "patient_city", "mask_pii"]
    assert "NEW" in command("sync", landing, lake_dir / "bronze")[1]
    assert "NEW" not in command("sync", landing, lake_dir / "bronze")[1]
    assert command("publish", lake_dir, *bind_args)[0] == 0
    assert "ALBY" not in command("view", lake_dir, "patients")[1]
    assert "ALBY" in command("view", lake_dir, "patients", "--role", "SYSADMIN")[1]
    assert (
        "ACHE 1"
        in command(
            "export", tmp_path / "out", "--bundles", lake_dir / "bronze", *bind_args
        )[1]
    )
    report = pq.read_table(tmp_path / "out/conditions_by_city")
    assert_same_rows(report, [("***PII MASKED***", "ACHE 1", 1)])


def test_run_warns_when_no_extension_url_matches(spark, tmp_path):
    birthplace = {"url": STU3_URLS.birth_place, "valueAddress": {"city": "Zed"}}
    (tmp_path / "p.json").write_text(bundle(patient("p", extension=[birthplace])))
    with pytest.warns(UserWarning, match="--urls"):
        build_lakehouse(spark, f"{tmp_path}/p.json", f"{tmp_path}/lake")


def test_join_rejects_duplicate_patient_ids(spark):
    df = spark.createDataFrame(
        [("p", 1), ("p", 2)], "patient_id string, bundle_id bigint"
    )
    with pytest.raises(DuplicatePatientError, match="p occurs 2 times"):
        join_patient_conditions(df.select("patient_id"), df, "bundle_id")
