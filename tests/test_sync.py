"""Test uploads to real directories and content-based incremental loads. All files are synthetic."""

import hashlib
import os
import shutil
from collections import Counter
from datetime import UTC, datetime

from chartlake.plans import loading
from chartlake.sources import stages
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.sync import sync_folder, sync_history
from tests.builders import bundle, file_row, patient, write_tables
from tests.compare import assert_same_rows, read_source_rows
from tests.plain_loader import patient_id, get_rejection_reason, strict_document

FIRST_RUN_TIMESTAMP = datetime(2025, 1, 16, tzinfo=UTC)
EARLY, LATE = 370, 390


def build_expected_history(source_dir: str) -> list[tuple]:
    """Build the expected sync history by replaying uploads and comparing content between runs."""
    uploads = [
        file
        for file in read_source_rows(source_dir, "landing_files")
        if file["content"] is not None
        and file["file_name"].endswith((".json", ".json.gz"))
    ]
    uploads.sort(key=lambda file: (file["uploaded_at"], file["upload_id"]))
    initial_uploads = [
        file for file in uploads if file["uploaded_at"] < FIRST_RUN_TIMESTAMP
    ]
    rows, prev_snapshot = [], {}
    for run_no, run_uploads in enumerate([initial_uploads, uploads], 1):
        snapshot = {(file["stage"], file["file_name"]): file for file in run_uploads}
        for file_key, file in snapshot.items():
            if (
                file_key in prev_snapshot
                and prev_snapshot[file_key]["content"] == file["content"]
            ):
                continue
            change_type = "REPLACED" if file_key in prev_snapshot else "NEW"
            rejection_reason = get_rejection_reason(file)
            status_and_checksum = (
                "SKIPPED" if rejection_reason else "LOADED"
            ), hashlib.md5(file["content"]).hexdigest()
            file_patient_id = (
                None if rejection_reason else patient_id(strict_document(file))
            )
            rows.append(
                (run_no, *file_key, change_type, *status_and_checksum, file_patient_id)
            )
        prev_snapshot = snapshot
    return rows


def test_new_and_replaced_files_are_ingested_once(spark, data_dir):
    assert_same_rows(
        loading.landing_folder_sync(spark, data_dir), build_expected_history(data_dir)
    )


def test_unsafe_file_names_stay_in_landing_dir_and_rerun_is_idempotent(spark, tmp_path):
    names = [
        ".h.json",
        "_u.json",
        "../../up.json",
        "/top.json",
        "a.json/b.json",
        "%2F%/.json",
    ]
    names += ["a.json", "A.json", "two\nlines \0*é.json", ".json"]
    rows = [
        *(
            file_row(n, bundle(patient(name)), name, uploaded=EARLY)
            for n, name in enumerate(names)
        ),
        file_row(20, "", "a.json", uploaded=LATE),
        file_row(21, "{}", "A.json", uploaded=LATE),
        file_row(22, bundle(patient("A.json")), "A.json", uploaded=LATE),
        file_row(23, None, "_u.json", uploaded=LATE),
        file_row(24, "1", "a.json", stage="..", uploaded=LATE),
        file_row(25, "2", "a.json", stage="", uploaded=LATE),
    ]
    source_dir = write_tables(tmp_path, landing_files=rows)
    target_dir = tmp_path / "lake"
    for _ in range(2):
        history_df = loading.landing_folder_sync(spark, source_dir, str(target_dir))
        assert_same_rows(history_df, build_expected_history(source_dir))
    assert sorted(path.name for path in target_dir.iterdir()) == ["bronze", "landing"]
    staged_paths = list((target_dir / "landing/internal").glob("*/*"))
    assert len(staged_paths) == len(names) and all(
        path.is_file() for path in staged_paths
    )


def test_uploads_are_bucketed_into_directories_and_preserve_names(spark, tmp_path):
    rows = [file_row(n, f"[{n}]", f"{n}.json", uploaded=EARLY) for n in range(300)]
    source_dir = write_tables(tmp_path, landing_files=rows)
    target_dir = tmp_path / "lake"
    stage_dir = target_dir / "landing/internal"
    stage_dir.mkdir(parents=True)
    (stage_dir / "0.json").write_text("[]")

    assert_same_rows(
        loading.landing_folder_sync(spark, source_dir, str(target_dir)),
        build_expected_history(source_dir),
    )
    files_per_dir = Counter(path.parent for path in stage_dir.rglob("*.json"))
    assert files_per_dir.total() == len(rows) and max(files_per_dir.values()) < 10
    assert (stage_dir / "0.json").read_text() == "[0]"


def test_multi_batch_directory_is_fully_ingested_with_relative_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stages, "_ENTRIES_PER_BATCH", 2)
    landing_dir = tmp_path / "area"
    bronze = BronzeTable(spark, f"{tmp_path}/bronze")
    names = [f"bucket-00/{n}.json" for n in range(5)]
    for subdir in ("bucket-00", "empty"):
        (landing_dir / "internal" / subdir).mkdir(parents=True)
    for name in names:
        (landing_dir / "internal" / name).write_text("{}")
    sync_folder(bronze, str(landing_dir))
    assert_same_rows(sync_history(bronze).select("file_name"), zip(names))


def test_change_detection_uses_content_not_mtime_or_root_path(spark, tmp_path):
    landing_dir = tmp_path / "area"
    bronze = BronzeTable(spark, f"{tmp_path}/bronze")
    (landing_dir / "internal").mkdir(parents=True)
    for name in "pq":
        (landing_dir / f"internal/{name}.json").write_text(bundle(patient(name)))
    os.utime(landing_dir / "internal/p.json", (9, 9))
    sync_folder(bronze, str(landing_dir))

    copied_dir = shutil.copytree(
        landing_dir, tmp_path / "copy", copy_function=shutil.copy
    )
    (copied_dir / "internal/p.json").write_text(bundle(patient("r")))
    os.utime(copied_dir / "internal/p.json", (9, 9))
    assert sync_folder(bronze, str(copied_dir)) == 2
    assert_same_rows(
        sync_history(bronze).select("run_no", "file_name", "arrival"),
        [(1, "p.json", "NEW"), (1, "q.json", "NEW"), (2, "p.json", "REPLACED")],
    )
    assert_same_rows(bronze.documents().select("bundle_id"), [(1,), (2,), (3,)])
