"""Test physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql.functions import col

from chartlake.analytics.sketches import common_city_conditions
from chartlake.masking.audits import value_leaks
from chartlake.models.conditions import conditions
from chartlake.models.entries import patient_addresses, sibling_combinations
from chartlake.models.extract import ClinicalExtract, extract_clinical_entries
from chartlake.models.patients import filter_non_null_patient_ids, patients
from chartlake.operators import selection
from chartlake.plans import loading, reports, streams
from chartlake.quality.dates import date_failures
from chartlake.quality.relationships import layer_counts
from chartlake.quality.shapes import path_census
from chartlake.quality.values import value_conflicts
from chartlake.reports import course, dashboard
from chartlake.sources.bronze import staged_documents
from chartlake.sources.catalog import Sources
from tests.compare import assert_same_rows


@pytest.fixture
def bronze(spark, odd_dir):
    return Sources(spark, odd_dir).read("bundles")


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("build", "shuffles"),
    [
        (
            lambda bronze: conditions(bronze).where(
                "condition_cd = '7' AND patient_id > ''"
            ),
            0,
        ),
        (
            lambda bronze: extract_clinical_entries(
                bronze, ["patient_sex"], ["condition_desc"]
            ),
            0,
        ),
        (patient_addresses, 0),
        (sibling_combinations, 0),
        (date_failures, 0),
        (lambda bronze: filter_non_null_patient_ids(patients(bronze)), 1),
        (value_leaks, 1),
        (value_conflicts, 2),
        (common_city_conditions, 2),
        (layer_counts, 3),
        (lambda bronze: course.episodes(conditions(bronze)), 3),
    ],
)
def test_documents_are_parsed_once(bronze, plan, build, shuffles):
    plan_text = plan(build(bronze))
    assert plan_text.count("parseJson") == 1
    assert plan_text.count("Exchange") == shuffles


def test_load_parses_once_without_shuffle(spark, odd_dir, plan):
    plan_text = plan(staged_documents(Sources(spark, odd_dir).read("landing_files")))
    assert (plan_text.count("parseJson"), plan_text.count("ArrowEvalPython")) == (1, 1)
    assert "Exchange" not in plan_text


def test_bronze_scan_uses_predicate_pushdown_and_column_pruning(bronze, plan):
    plan_text = plan(conditions(bronze.where(col("bundle_id") > 5), ["condition_cd"]))
    assert "GreaterThan(bundle_id,5)" in plan_text
    assert "ReadSchema: struct<bundle_id:bigint,json_string:string>" in plan_text


def test_reports_read_extract_instead_of_raw_documents(bronze, plan):
    extract = ClinicalExtract.of(bronze, ["patient_sex"], ["condition_desc"])
    plan_text = plan(dashboard.conditions_by_sex(extract.patients, extract.conditions))
    assert not re.search("json_string|Python|Cartesian|NestedLoop", plan_text)


def test_path_census_parses_only_in_map_in_arrow(bronze, plan):
    plan_text = plan(path_census(bronze))
    assert (
        plan_text.count("parseJson"),
        plan_text.count("MapInArrow"),
        plan_text.count("Exchange"),
    ) == (0, 1, 1)


@pytest.mark.parametrize(
    "job",
    [
        loading.bronze_load_resume,
        loading.bronze_compact_repeats,
        streams.stream_bronze_ingest,
    ],
)
def test_selected_documents_are_not_shuffled(
    spark, odd_dir, written_plans, monkeypatch, job
):
    expected = job(spark, odd_dir).collect()
    written_plans.clear()
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 8)
    assert_same_rows(job(spark, odd_dir).collect(), expected)
    assert "BroadcastHashJoin" in written_plans[-1]
    assert not re.search(r"\bExchange", written_plans[-1])


def test_report_run_scans_loaded_documents_once(spark, odd_dir, written_plans):
    reports.files_to_report_run(spark, odd_dir)
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*json_string", "".join(written_plans)))
        == 1
    )
