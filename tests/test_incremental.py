"""Tests that upserts and refreshes match a rebuild, are idempotent and recover from failures."""

import pytest

from chartlake.incremental.report import IncrementalReport
from chartlake.plans import incremental
from chartlake.sources.catalog import read_bundles
from chartlake.sources.tables import Table
from tests.builders import (
    bundle,
    bundle_row,
    make_bundles_df,
    condition,
    patient,
    write_tables,
)
from tests.compare import assert_same_rows, run_query, read_source_rows, run_job_sql
from tests.plain_loader import load_bundle_rows

LATEST_PATIENTS_SQL = """
SELECT DISTINCT ON (patient_id) patient_id,
    CASE
        WHEN bundle_id >= 0 THEN 'KEPT'
        WHEN max(bundle_id) OVER (PARTITION BY patient_id) >= 0 THEN 'UPDATED'
        ELSE 'INSERTED'
    END,
    modified_at, last_nm, first_nm, sex, city,
    CASE resource ->> '$.maritalStatus.text'
        WHEN 'M' THEN 'MARRIED'
        WHEN 'S' THEN 'SINGLE'
        ELSE upper(resource ->> '$.maritalStatus.text')
    END,
    if(death IS NULL, 'UNKNOWN', 'TRUE')
FROM records
WHERE patient_id IS NOT NULL
ORDER BY modified_at DESC, bundle_id DESC, entry_pos
"""
CITY_REPORT_SQL = """
SELECT city, condition_desc, count(*)
FROM newest_records JOIN codings USING (patient_id)
GROUP BY ALL
"""


def test_patient_upsert_matches_rebuild_and_is_idempotent(spark, data_dir, tmp_path):
    # Give staged files lower IDs than all existing bundles so they lose ties in a full rebuild.
    staged = [
        (bundle_id - 10**15, *rest) for bundle_id, *rest in load_bundle_rows(data_dir)
    ]
    loaded = [tuple(row.values()) for row in read_source_rows(data_dir, "bundles")]
    expected = run_query(
        LATEST_PATIENTS_SQL, write_tables(tmp_path, bundles=loaded + staged)
    )
    assert {row[1] for row in expected} == {"KEPT", "UPDATED", "INSERTED"}

    target = str(tmp_path / "current")
    assert_same_rows(
        incremental.patients_upsert_newest(spark, data_dir, target), expected
    )
    row_count = Table(spark, target).read().count()
    assert_same_rows(
        incremental.patients_upsert_newest(spark, data_dir, target),
        [(patient_id, "KEPT", *values) for patient_id, _, *values in expected],
    )
    assert Table(spark, target).read().count() == row_count


def test_condition_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df = incremental.conditions_upsert_newest(spark, odd_dir, str(tmp_path))
    second_df = incremental.conditions_upsert_newest(spark, odd_dir, str(tmp_path))
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert_same_rows(second_df.select("action").distinct(), [("UNCHANGED",)])


def test_report_refresh_matches_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    incremental.report_incremental_refresh(spark, odd_dir, str(tmp_path))
    assert incremental.report_incremental_refresh(
        spark, odd_dir, str(tmp_path)
    ).isEmpty()
    stored_df = IncrementalReport(spark, str(tmp_path), "patient_city").read()
    assert_same_rows(stored_df, run_query(CITY_REPORT_SQL, odd_dir))


def test_refresh_defers_orphan_conditions_and_regroups_updated_patients(
    spark, tmp_path
):
    rows = [
        bundle_row(1, bundle(patient("p", address=[]), condition("c", "1")), 1),
        bundle_row(2, bundle(patient("p", gender="male")), 2),
        bundle_row(3, bundle(patient("p", gender="female"), condition("d", "1")), 3),
        bundle_row(4, bundle(patient("p", gender="outdated")), 0, loaded=4),
    ]
    expected_changes = [[], [("MALE", 0, 1)], [("MALE", 1, 0), ("FEMALE", 0, 2)], []]
    report = IncrementalReport(spark, str(tmp_path), "patient_sex")
    for bundle_count, expected in enumerate(expected_changes, 1):
        changes_df = report.refresh(make_bundles_df(spark, rows[:bundle_count]))
        assert_same_rows(changes_df.drop("condition_desc"), expected)
        if bundle_count == 2:
            report.compact()
    assert_same_rows(report.read(), [("FEMALE", "ACHE 1", 2)])


def test_report_recovers_from_failure_between_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    def interrupt_write(*args, **kwargs):
        raise InterruptedError

    def open_report():
        return IncrementalReport(spark, str(tmp_path), "patient_sex")

    batches = [
        read_bundles(spark, odd_dir).where(f"bundle_id % 3 = {i}") for i in range(3)
    ]
    open_report().add(batches[0], "a")
    failing_report = open_report()
    monkeypatch.setattr(failing_report.table, "replace", interrupt_write)
    with pytest.raises(InterruptedError):
        failing_report.add(batches[1], "b")
    open_report().add(batches[2], "c")
    open_report().add(batches[1], "b")
    assert_same_rows(
        open_report().read(), run_job_sql("stream_condition_sex_counts", odd_dir)
    )


def test_bundles_are_counted_once_regardless_of_load_time_or_failure(
    spark, tmp_path, monkeypatch
):
    def interrupt_write(*args, **kwargs):
        raise InterruptedError

    bundle_json = bundle(patient("p"), condition("c", "1"))
    rows = [
        bundle_row(i, bundle_json, loaded=load_day)
        for i, load_day in enumerate((5, 5, 1))
    ]
    report = IncrementalReport(spark, str(tmp_path), "patient_sex")
    report.add_new(make_bundles_df(spark, rows[:1]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report.ledger, "append", interrupt_write)
        report.add_new(make_bundles_df(spark, rows[:2]))
    assert_same_rows(
        report.refresh(make_bundles_df(spark, rows)), [("FEMALE", "ACHE 1", 1, 3)]
    )
