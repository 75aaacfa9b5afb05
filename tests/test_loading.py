"""Tests for loading jobs: parity with a pure Python loader, directory ingestion and reruns."""

import gzip
import hashlib
import json
import os
from collections import Counter

import pytest
from pyspark.sql.functions import to_json

from chartlake.models.conditions import conditions
from chartlake.plans import loading, streams
from chartlake.sources.bronze import (
    BronzeTable,
    LoadAborted,
    find_duplicate_documents,
    staged_documents,
)
from chartlake.sources.catalog import Sources
from chartlake.sources.json_format import JsonFormat, parse_files
from chartlake.sources.stages import directory_listing, list_folder, read_folder
from tests import plain_loader as plain
from tests.builders import (
    bronze_from_texts,
    bundle,
    condition,
    file_row,
    make_files_df,
    patient,
    write_tables,
)
from tests.compare import assert_same_rows, read_source_rows, to_tuples
from tests.odd_tables import VALID_BUNDLE_BYTES, EDGE_CASE_FILES, make_mutated_files
from tests.plain_loader import (
    count_entries,
    read_valid_files,
    patient_id,
    get_rejection_reason,
    get_root_type,
)


@pytest.fixture(scope="module")
def mutated_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("mutated"), landing_files=make_mutated_files(20_000)
    )


@pytest.fixture(params=["sample", "odd", "mutated"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_edge_case_files_have_expected_rejection_reasons(spark):
    rows = [
        file_row(i, content, name)
        for i, (name, content, _) in enumerate(EDGE_CASE_FILES)
    ]
    assert_same_rows(
        parse_files(make_files_df(spark, rows)).select("file_name", "reason"),
        [(name, reason) for name, _, reason in EDGE_CASE_FILES],
    )


def test_skip_file_load_stores_valid_documents_unchanged(spark, data_dir, tmp_path):
    valid_files = read_valid_files(data_dir)
    invalid_files = [
        file
        for file in read_source_rows(data_dir, "landing_files")
        if get_rejection_reason(file)
    ]
    assert_same_rows(
        loading.bronze_load_skip_file(spark, data_dir, str(tmp_path)),
        [
            (file["upload_id"], file["file_name"], "SKIPPED", None, None, None)
            for file in invalid_files
        ]
        + [
            (
                f["upload_id"],
                f["file_name"],
                "LOADED",
                get_root_type(d),
                patient_id(d),
                count_entries(d),
            )
            for f, d in valid_files
        ],
    )
    bronze = BronzeTable(spark, str(tmp_path))
    stored = to_tuples(bronze.documents().select("upload_id", to_json("json_string")))
    assert {key: json.loads(text) for key, text in stored} == {
        f["upload_id"]: d for f, d in valid_files
    }
    assert_same_rows(
        bronze.quarantine().select("upload_id", "reason", "content"),
        [
            (file["upload_id"], get_rejection_reason(file), file["content"])
            for file in invalid_files
        ],
    )


def test_validation_report(spark, data_dir):
    def get_size_bytes(content):
        return None if content is None else len(content)

    assert_same_rows(
        loading.load_validation_report(spark, data_dir),
        [
            (
                file["upload_id"],
                file["file_name"],
                get_rejection_reason(file),
                get_size_bytes(file["content"]),
            )
            for file in read_source_rows(data_dir, "landing_files")
            if get_rejection_reason(file)
        ],
    )


def test_strip_outer_array_explodes_only_top_level(spark, data_dir):
    assert_same_rows(
        loading.load_strip_outer_array(spark, data_dir),
        [
            (
                file["upload_id"],
                position,
                get_root_type(item),
                patient_id(item),
                count_entries(item),
            )
            for file, value in read_valid_files(data_dir)
            for position, item in enumerate(
                value if isinstance(value, list) else [value]
            )
        ],
    )


def test_json_lines_file_loads_only_if_all_lines_are_valid(spark, data_dir):
    def parse_documents(file):
        text = plain.decode_file(file)
        if get_rejection_reason(file) is None:
            return [plain.parse_json(text)]
        return [
            plain.parse_json(line) for line in text.split("\n") if line.strip(" \t\r")
        ]

    assert_same_rows(
        loading.load_multi_document_files(spark, data_dir),
        [
            (
                file["upload_id"],
                position,
                len(documents),
                patient_id(doc),
                count_entries(doc),
            )
            for file, documents in read_valid_files(data_dir, parse_documents)
            for position, doc in enumerate(documents)
        ],
    )


def test_lenient_format_repairs_and_flags_invalid_utf8_and_duplicate_keys(
    spark, data_dir
):
    def parse_lenient(file):
        return plain.parse_json(plain.decode_file(file, "replace"), allow_repeats=True)

    def parse_replacing_invalid_utf8(file):
        return plain.parse_json(plain.decode_file(file, "replace"))

    assert_same_rows(
        loading.load_lenient_format(spark, data_dir),
        [
            (
                file["upload_id"],
                get_rejection_reason(file) == "BAD_UTF8",
                get_rejection_reason(file, parse_replacing_invalid_utf8)
                == "DUPLICATE_KEY",
                patient_id(document),
                plain.get_json_text(
                    document, "entry", 0, "resource", "name", 0, "family"
                ),
                plain.get_json_text(document, "entry", 0, "resource", "gender"),
                count_entries(document),
            )
            for file, document in read_valid_files(data_dir, parse_lenient)
        ],
    )


def test_null_fields_are_stripped_at_every_depth(spark, data_dir):
    def strip_nulls(value, counts):
        if isinstance(value, dict):
            counts.update(
                "removed" if item is None else "kept" for item in value.values()
            )
            return {
                key: strip_nulls(item, counts)
                for key, item in value.items()
                if item is not None
            }
        return (
            [strip_nulls(item, counts) for item in value]
            if isinstance(value, list)
            else value
        )

    expected = {}
    for file, document in read_valid_files(data_dir):
        document = strip_nulls(document, field_counts := Counter())
        expected[file["upload_id"]] = (
            field_counts["removed"],
            field_counts["kept"],
            document,
        )
    rows = to_tuples(loading.load_strip_null_values(spark, data_dir))
    assert len(rows) == len(expected)
    assert {
        key: (n_removed, n_kept, json.loads(text))
        for key, n_removed, n_kept, text in rows
    } == expected


def test_format_options_can_be_combined(spark):
    json_format = JsonFormat("gzip", True, True, True, True, True)
    # Synthetic input that deliberately contains an invalid UTF-8 byte and a duplicate key.
    content = (
        b'[{"a": 1, "a": null, "b": "\xff"}, 0.12345678901234567890123]\n{"c": null}\n'
    )
    files_df = make_files_df(spark, [file_row(1, gzip.compress(content))])
    documents_df = staged_documents(files_df, json_format)
    expected_texts = [
        '{"b":"\N{REPLACEMENT CHARACTER}"}',
        "0.12345678901234567890123",
        "{}",
    ]
    assert_same_rows(
        documents_df.select("position", to_json("json_string"), "fields_removed"),
        [(position, text, 2) for position, text in enumerate(expected_texts)],
    )
    assert documents_df.select("bundle_id").distinct().count() == 3


def test_gzip_exceeding_decompressed_size_limit_is_rejected(spark):
    files_df = make_files_df(
        spark, [file_row(1, gzip.compress(b"[]" + b" " * 10**6), "big.json.gz")]
    )
    assert parse_files(files_df).first().reason is None
    assert (
        parse_files(files_df, JsonFormat(max_unpacked_bytes=1000)).first().reason
        == "TOO_LARGE"
    )


def test_unknown_options_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="compression"):
        JsonFormat(compression="zip")
    with pytest.raises(ValueError, match="on_error"):
        BronzeTable(spark, str(tmp_path)).load(
            make_files_df(spark, []), on_error="continue"
        )


@pytest.mark.parametrize("method", ["load", "load_new"])
def test_abort_mode_writes_nothing(spark, tmp_path, method):
    bronze = BronzeTable(spark, str(tmp_path))
    valid_file = file_row(1, VALID_BUNDLE_BYTES)
    with pytest.raises(LoadAborted, match="2.json is refused as MALFORMED"):
        getattr(bronze, method)(
            make_files_df(spark, [valid_file, file_row(2, "{")]), on_error="abort"
        )
    assert not os.listdir(tmp_path)
    getattr(bronze, method)(make_files_df(spark, [valid_file]), on_error="abort")
    assert bronze.documents().count() == 1


def test_validation_in_abort_mode_writes_nothing(spark, odd_dir, tmp_path):
    with pytest.raises(LoadAborted):
        loading.load_validation_report(spark, odd_dir, str(tmp_path), on_error="abort")
    assert not os.listdir(tmp_path)


def test_resume_loads_each_new_file_once(spark, data_dir, tmp_path):
    bundles = read_source_rows(data_dir, "bundles")
    initial_counts = Counter(
        (row["source_file"], row["modified_at"]) for row in bundles
    )
    expected_counts = Counter(initial_counts)
    outcomes = []
    for file in sorted(
        read_source_rows(data_dir, "landing_files"), key=lambda file: file["upload_id"]
    ):
        version = file["file_name"], file["modified_at"]
        if version in initial_counts:
            status = "ALREADY_LOADED"
        elif get_rejection_reason(file):
            status = "SKIPPED"
        else:
            status, expected_counts[version] = (
                "REPEAT" if version in expected_counts else "LOADED"
            ), 1
        outcomes.append((file["upload_id"], version, status))

    first_df = loading.bronze_load_resume(spark, data_dir, str(tmp_path))
    assert_same_rows(
        first_df,
        [(key, ver[0], status, expected_counts[ver]) for key, ver, status in outcomes],
    )
    bronze = BronzeTable(spark, str(tmp_path))
    row_counts = bronze.documents().count(), bronze.quarantine().count()
    assert row_counts == (
        expected_counts.total(),
        sum(status == "SKIPPED" for *_, status in outcomes),
    )

    second_df = loading.bronze_load_resume(spark, data_dir, str(tmp_path))
    assert_same_rows(
        second_df.select("upload_id", "status"),
        [
            (key, "ALREADY_LOADED" if expected_counts[ver] else "SKIPPED")
            for key, ver, _ in outcomes
        ],
    )
    assert (bronze.documents().count(), bronze.quarantine().count()) == row_counts


def test_quarantined_file_loads_on_retry_with_lenient_format(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path))
    files_df = make_files_df(
        spark, [file_row(key, '{"a": 1, "a": 2}', "a.json") for key in (1, 2)]
    )
    bronze.load_new(files_df)
    assert_same_rows(
        bronze.outcomes(files_df, 0).select("status"), [("SKIPPED",), ("SKIPPED",)]
    )
    bronze.load_new(files_df, JsonFormat(allow_duplicate_keys=True))
    assert (
        bronze.outcomes(files_df, 1).where("upload_id = 1").first().status == "LOADED"
    )
    assert bronze.documents().count() == 1


def test_stream_ingest_deduplicates_by_file_name_and_content(spark, data_dir):
    expected = {
        (
            file["file_name"],
            hashlib.md5(file["content"]).hexdigest(),
            patient_id(d),
            count_entries(d),
        )
        for file, d in read_valid_files(data_dir)
    }
    assert_same_rows(streams.stream_bronze_ingest(spark, data_dir), expected)


def test_directory_load_uses_same_format_as_table_load(spark, empty_dir, tmp_path):
    daily_dir = tmp_path / "landing area" / "daily"
    daily_dir.mkdir(parents=True)
    for name, content, _ in EDGE_CASE_FILES:
        if content is not None:
            (daily_dir / name).write_bytes(content)
    landing_dir = str(daily_dir.parent)
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    outcomes_df = loading.bronze_load_skip_file(
        spark, empty_dir, bronze.table.path, landing_dir
    )
    listing_df = loading.stage_directory_listing(spark, empty_dir, landing_dir)
    assert_same_rows(outcomes_df.select("file_name"), listing_df.select("file_name"))
    assert_same_rows(
        bronze.table.read().select("source_file", "reason"),
        [
            (f"daily/{name}", reason)
            for name, content, reason in EDGE_CASE_FILES
            if content is not None and name.endswith((".json", ".json.gz"))
        ],
    )


def test_directory_listing_shows_new_and_replaced_files(spark, tmp_path):
    def read_listing():
        files_df = read_folder(spark, tmp_path.as_uri(), stage="external")
        return directory_listing(files_df).select(
            "stage", "file_name", "size_bytes", "md5"
        )

    def make_row(name, content):
        return "external", name, len(content), hashlib.md5(content).hexdigest()

    (tmp_path / "a 50%.json").write_bytes(b"{}")
    assert_same_rows(read_listing(), [make_row("a 50%.json", b"{}")])
    (tmp_path / "a 50%.json").write_bytes(b"{bad")
    (tmp_path / "b.json").write_bytes(b"[]")
    assert_same_rows(
        read_listing(), [make_row("a 50%.json", b"{bad"), make_row("b.json", b"[]")]
    )
    sizes_df = list_folder(spark, str(tmp_path)).drop("modified_at")
    assert_same_rows(sizes_df, [("a 50%.json", 4), ("b.json", 2)])


def test_compaction_preserves_full_rows_and_is_idempotent(spark, odd_dir, tmp_path):
    retained_ids = {
        row[0]
        for row in to_tuples(
            loading.bronze_compact_repeats(spark, odd_dir, str(tmp_path))
        )
    }
    compacted_df = Sources(spark, locations={"bundles": str(tmp_path)}).read("bundles")
    bundles = read_source_rows(odd_dir, "bundles")
    assert len(retained_ids) < len(bundles)
    assert_same_rows(
        compacted_df,
        [row.values() for row in bundles if row["bundle_id"] in retained_ids],
    )
    assert find_duplicate_documents(compacted_df).count() == len(retained_ids)


def test_empty_and_hidden_files_are_reported_once(spark, empty_dir, tmp_path):
    landing_dir = tmp_path / "area"
    target = str(tmp_path / "bronze")
    (landing_dir / "_batch").mkdir(parents=True)
    names = ["ok.json", "_u.json", ".h.json", "_batch/x.json"]
    for name in names:
        (landing_dir / name).write_bytes(VALID_BUNDLE_BYTES)
    (landing_dir / "empty.json").touch()
    for _ in range(2):
        outcomes_df = loading.bronze_load_skip_file(
            spark, empty_dir, target, str(landing_dir)
        )
        assert_same_rows(
            outcomes_df.select("file_name", "status"),
            [("empty.json", "SKIPPED"), *((name, "LOADED") for name in names)],
        )


def test_second_load_reports_only_its_input_files(spark, tmp_path_factory, tmp_path):
    for upload_ids in ((1, 2), (2, 3)):
        files = [file_row(upload_id, VALID_BUNDLE_BYTES) for upload_id in upload_ids]
        source_dir = write_tables(tmp_path_factory.mktemp("files"), landing_files=files)
        result_df = loading.load_lenient_format(spark, source_dir, str(tmp_path))
        assert_same_rows(result_df.select("upload_id"), zip(upload_ids))
    assert BronzeTable(spark, str(tmp_path)).documents().count() == 3


def make_bundle_with_extra_field(value: str) -> str:
    return bundle(patient("p"), condition("c", "1"))[:-1] + f', "extra": {value}}}'


def test_bundles_with_long_or_deeply_nested_values_are_retained(spark):
    texts = [
        make_bundle_with_extra_field(v)
        for v in (f'"{"x" * 21_000_000}"', "9" * 1001, "[" * 999 + "]" * 999)
    ]
    assert conditions(bronze_from_texts(spark, *texts)).count() == 3
    files_df = make_files_df(spark, [file_row(i, text) for i, text in enumerate(texts)])
    assert conditions(staged_documents(files_df)).count() == 3


@pytest.mark.parametrize(
    "value", ["[" * 1400 + "]" * 1400, f'{{"{"k" * 50_001}": 1}}'], ids=len
)
def test_documents_exceeding_parser_limits_are_reported(spark, value):
    files_df = make_files_df(
        spark,
        [file_row(1, make_bundle_with_extra_field(value)), file_row(2, "[" * 9000)],
    )
    assert_same_rows(
        parse_files(files_df).select("reason"), [("TOO_COMPLEX",), ("MALFORMED",)]
    )
    with pytest.raises(Exception, match="a document has over"):
        conditions(
            bronze_from_texts(spark, make_bundle_with_extra_field(value))
        ).collect()


def test_duplicate_keys_are_resolved_at_any_depth(spark):
    files_df = make_files_df(
        spark, [file_row(1, "[" * 990 + '{"a": 1, "a": [2, []]}' + "]" * 990)]
    )
    documents_df = staged_documents(files_df, JsonFormat(allow_duplicate_keys=True))
    assert (
        documents_df.select(to_json("json_string")).first()[0].strip("[]")
        == '{"a":[2,[]]}'
    )
