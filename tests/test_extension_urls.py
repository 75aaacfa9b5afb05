"""Test validation of a feed's extension URLs against the patient model, using synthetic patients."""

import warnings

import pytest

from chartlake.models.patient_fields import SAMPLE_URLS, STU3_URLS, URLS_SETTING
from chartlake.plans import silver
from chartlake.quality.extensions import url_coverage, warn_if_no_urls_match
from chartlake.session import session_settings
from tests.builders import bronze_from_texts, bundle, bundle_row, patient, write_tables
from tests.compare import assert_same_rows


def test_coverage_uses_configured_urls(spark):
    urls = [
        STU3_URLS.race,
        STU3_URLS.race,
        SAMPLE_URLS.race,
        "BIRTHPLACE",
        "birthPlace/",
        None,
    ]
    entries = patient("p", extension=[{"url": url} for url in urls]), patient(
        "q", extension=None
    )
    with session_settings(spark, {URLS_SETTING: "stu3"}):
        coverage = url_coverage(bronze_from_texts(spark, bundle(*entries)))
    assert coverage.where("status = 'ABSENT'").count() == 6
    assert_same_rows(
        coverage.where("status != 'ABSENT'"),
        [
            (STU3_URLS.race, "MATCHED", "us-core-race", 2, 1, 0.5),
            (SAMPLE_URLS.race, "NEAR_MISS", "us-core-race", 1, 1, 0.5),
            ("BIRTHPLACE", "NEAR_MISS", "birthPlace", 1, 1, 0.5),
            ("birthPlace/", "UNUSED", None, 1, 1, 0.5),
            (None, "UNUSED", None, 1, 1, 0.5),
        ],
    )


@pytest.mark.parametrize("job", [silver.silver_patients, silver.silver_model_run])
def test_model_run_warns_when_no_url_matches(spark, tmp_path, job):
    unmatched_bundle = bundle(patient("p", extension=[{"url": STU3_URLS.race}, {}]))
    with pytest.warns(UserWarning, match="--urls"):
        job(spark, write_tables(tmp_path, bundles=[bundle_row(1, unmatched_bundle)]))


def test_no_warning_with_one_matching_url_or_no_patients(spark):
    with warnings.catch_warnings():
        warnings.filterwarnings("error", message="no patient extension")
        warn_if_no_urls_match(bronze_from_texts(spark, bundle()))
        url_only_patient = patient("p", extension=[{}, {"url": SAMPLE_URLS.race}])
        warn_if_no_urls_match(bronze_from_texts(spark, bundle(url_only_patient)))


@pytest.mark.filterwarnings("error:no patient extension")
def test_url_scan_stops_at_first_match(spark):
    matched_bundle = bundle(patient("p"))
    unmatched_bundle = bundle(patient("q", extension=[{"url": STU3_URLS.race}]))
    warn_if_no_urls_match(
        bronze_from_texts(spark, None, *[unmatched_bundle] * 6, matched_bundle)
    )

    sc, job_group = spark.sparkContext, "early-match"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        warn_if_no_urls_match(
            bronze_from_texts(spark, matched_bundle, *[unmatched_bundle] * 7)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds] == [1]
