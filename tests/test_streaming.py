"""Test streaming jobs with out-of-order micro-batches, restarts and batch replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartlake.cli import JOBS
from chartlake.incremental.history import StatusHistory
from chartlake.plans import streams
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.catalog import Sources
from chartlake.sources.tables import KeyedTable, Table
from chartlake.streaming import batches, feeds
from tests.builders import (
    arrow_table,
    bundle,
    bundle_row,
    condition,
    day,
    patient,
    write_tables,
)
from tests.compare import assert_same_rows, read_source_rows, run_job_sql
from tests.plain_loader import get_rejection_reason

BUNDLE_STREAMING_JOBS = [
    name for name in JOBS if name.startswith("stream_") and "ingest" not in name
]


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)


def run_in_batches_with_restarts(spark, job, source_path: Path, work_dir: Path):
    """Split the source rows randomly into three files and restart the job after writing each."""
    table = pq.read_table(source_path)
    input_dir = work_dir / source_path.name
    target_dir = work_dir / "target"
    shuffled_indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
    input_dir.mkdir()
    for batch_index in range(3):
        pq.write_table(
            table.take(shuffled_indices[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )
        result_df = job(spark, str(work_dir), str(target_dir))
        if batch_index == 1:
            # Simulate a crash between writing a batch and committing it to the checkpoint.
            commit_files = list(target_dir.rglob("_progress/commits/*1*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    return result_df


@pytest.mark.parametrize("name", BUNDLE_STREAMING_JOBS)
def test_batches_and_restarts_do_not_change_the_result(spark, odd_dir, tmp_path, name):
    result_df = run_in_batches_with_restarts(
        spark, JOBS[name], Path(odd_dir, "bundles.parquet"), tmp_path
    )
    assert_same_rows(result_df, run_job_sql(name, odd_dir))


def test_ingest_processes_each_file_exactly_once(spark, odd_dir, tmp_path):
    source_path = Path(odd_dir, "landing_files.parquet")
    result_df = run_in_batches_with_restarts(
        spark, streams.stream_bronze_ingest, source_path, tmp_path
    )
    assert_same_rows(result_df, streams.stream_bronze_ingest(spark, odd_dir))
    files = read_source_rows(odd_dir, "landing_files")
    assert_same_rows(
        BronzeTable(spark, f"{tmp_path}/target")
        .quarantine()
        .select("file_name", "content"),
        {
            (file["file_name"], file["content"])
            for file in files
            if get_rejection_reason(file)
        },
    )


def test_landing_files_stream_through_bronze_to_silver(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    bronze = BronzeTable(spark, f"{tmp_path}/bronze")
    patients_table = KeyedTable(spark, f"{tmp_path}/patients", ["patient_id"])
    for name in ("p", "q"):
        (landing_dir / f"{name}.json").write_text(
            bundle(patient(name), condition("c", "1"))
        )
        (landing_dir / f"{name}-cut.json").write_text("{")
        feeds.ingest_folder(str(landing_dir), bronze).awaitTermination()
        bronze.table.compact()
        bundles_df = Sources(spark, locations={"bundles": bronze.table.path}).stream(
            "bundles"
        )
        feeds.upsert_masked_patients(bundles_df, patients_table).awaitTermination()
    assert_same_rows(
        patients_table.read().select("patient_id", "records"), [("p", 1), ("q", 1)]
    )


def test_late_bundles_update_and_retract_status_changes_in_running_stream(
    spark, tmp_path
):
    def process_bundle(bundle_id, status, modified_day):
        bundle_json = bundle(patient("p"), condition("c", clinicalStatus=status))
        hidden_path = input_dir / f".{bundle_id}"
        pq.write_table(
            arrow_table("bundles", [bundle_row(bundle_id, bundle_json, modified_day)]),
            hidden_path,
        )
        hidden_path.rename(input_dir / f"{bundle_id}.parquet")
        # The first call may return based on a directory listing started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        return history.changes().select("changed_at", "new_status")

    input_dir = tmp_path / "bundles.parquet"
    history = StatusHistory(spark, f"{tmp_path}/history")
    input_dir.mkdir()
    bundles_df = Sources(spark, str(tmp_path)).stream("bundles")
    query = feeds.track_statuses(bundles_df, history, interval="1 second")
    try:
        assert_same_rows(process_bundle(1, "active", 1), [])
        assert_same_rows(process_bundle(2, "resolved", 3), [(day(3), "RESOLVED")])
        assert_same_rows(process_bundle(3, "resolved", 2), [(day(2), "RESOLVED")])
        assert_same_rows(process_bundle(4, "resolved", 1), [])
    finally:
        query.stop()


def test_pii_does_not_leak_into_masked_table_or_state_store(spark, tmp_path):
    source_dir = write_tables(tmp_path, bundles=[bundle_row(1, bundle(patient("p")))])
    streams.stream_masked_patients(spark, source_dir, f"{tmp_path}/target")
    state_df = spark.read.format("statestore").load(f"{tmp_path}/target/_progress")
    for stored_df in (state_df, Table(spark, f"{tmp_path}/target").read()):
        text = str(stored_df.collect())
        assert "ALBY" in text and "ssn-of-p" not in text


def test_cluster_uses_rocksdb_state_store(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "is_local", lambda session: False)
    result_df = streams.stream_silver_conditions(spark, odd_dir, str(tmp_path))
    assert_same_rows(result_df, run_job_sql("stream_silver_conditions", odd_dir))
    assert "RocksDBStateStoreProvider" in (tmp_path / "_progress/offsets/0").read_text()


def test_replaced_file_is_loaded_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    bronze = BronzeTable(spark, f"{tmp_path}/bronze")
    landing_dir.mkdir()
    for content, expected_count in (("[1]", 1), ("[2]", 2), (None, 2), ("[2]", 2)):
        if content:
            (landing_dir / "a.json").write_text(content)
        feeds.ingest_folder(str(landing_dir), bronze).awaitTermination()
        assert bronze.documents().count() == expected_count


def test_table_stream_ignores_uncommitted_writes(spark, tmp_path):
    source = Table(spark, f"{tmp_path}/source")
    sink = Table(spark, f"{tmp_path}/copy")
    source.append(spark.range(3))
    # Simulate a writer that crashed just before writing its _SUCCESS marker.
    df = spark.range(3, 5)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{source.path}/table_version=2/table_write=append--stopped")
    for expected_count in (3, 5):
        batches.start_foreach_batch(
            source.stream(), sink, sink.append
        ).awaitTermination()
        assert_same_rows(sink.read(), zip(range(expected_count)))
        source.append(df)
