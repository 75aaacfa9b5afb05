"""Tests that each job matches its reference SQL and handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from chartlake.cli import JOBS
from chartlake.plans import sql
from tests.compare import assert_same_rows, run_sql, run_job_sql

STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected jobs, run concurrently as none saturates the machine alone."""

    def run_job(job: str, tables: str):
        return JOBS[job](spark.newSession(), folders[tables]).toArrow()

    tests = request.session.items
    cases = [test.callspec.params for test in tests if "results" in test.fixturenames]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(results, folders, job, tables):
    actual = results[job, tables].result()
    expected = run_sql(STATEMENTS[job], folders[tables])
    assert expected.num_rows > 0
    actual_schema, expected_schema = (
        from_arrow_schema(t.schema).simpleString() for t in (actual, expected)
    )
    assert actual_schema == expected_schema
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables(results, folders, job, tables):
    expected = run_job_sql(job, folders[tables]) if job in STATEMENTS else []
    assert_same_rows(results[job, tables].result(), expected)


def test_report_by_sex_is_sorted_by_count_descending(spark, odd_dir):
    report_df = JOBS["patients_by_condition_by_sex"](spark, odd_dir)
    counts = [row.patient_count for row in report_df.collect()]
    assert counts == sorted(counts, reverse=True)


def test_preview_is_sorted_by_bundle_id(spark, odd_dir):
    rows = JOBS["bronze_preview"](spark, odd_dir).collect()
    assert [row.bundle_id for row in rows] == [0, 1, 2, 3, 4]
