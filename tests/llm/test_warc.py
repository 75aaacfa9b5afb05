import base64
import gzip
import hashlib
import io

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chartlake import workspace
from chartlake.llm import jobs, warc
from chartlake.llm.warc_format import compress_record, parse_records
from tests.compare import assert_same_rows
from tests.llm.corpus import write_table

# Synthetic pages; one deliberately contains text that looks like WARC record headers.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (9, "http://a.example/9", "<p>same</p>"),
    (9, "http://a.example/9", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        -4,
        "http://b.example/é \r\nWARC-Type: x",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    (5, "http://b.example/long", "long " * 500_000),
]


def made_up_record(kind, name, *named, block=b""):
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Concurrent-To": " ".join(named),
    }
    return compress_record(
        {key: value for key, value in fields.items() if value}, block
    )


def expected_pages(pages):
    rows, stored_payloads = [], set()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            i
            for i, _, other in pages
            if (other or "") == (html or "") and i is not None
        )
        is_response = page_id == canonical_id and payload not in stored_payloads
        stored_payloads |= {payload} if is_response else set()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if is_response else ("revisit", canonical_id)
        )
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return rows


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_through_archives(like_a_cluster, tmp_path, pages):
    result = jobs.warc_captures(like_a_cluster, write_table(tmp_path, "pages", pages))
    assert_same_rows(result.drop("target_uri"), expected_pages(pages))


def test_sizes_and_digests_are_computed_from_assembled_payloads(
    spark, tmp_path, monkeypatch
):
    original_assemble = warc.assemble_captures

    def assemble_without_size_and_digest(records):
        placeholders = {
            "payload_bytes": lit(-1).cast("long"),
            "payload_digest": lit(""),
        }
        return original_assemble(records.withColumns(placeholders))

    monkeypatch.setattr(warc, "assemble_captures", assemble_without_size_and_digest)
    result = jobs.warc_captures(spark, write_table(tmp_path, "pages", PAGES))
    assert_same_rows(result.drop("target_uri"), expected_pages(PAGES))


def test_link_resolution_temp_data_is_deleted_before_payload_shuffle(
    like_a_cluster, tmp_path, monkeypatch
):
    spark = like_a_cluster
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    pages = jobs.read_table(spark, write_table(tmp_path, "pages", PAGES), "pages")
    records = warc.read_records(warc.write_archives(pages, str(tmp_path / "archives")))

    with workspace.expiring_steps(spark):
        captures = warc.assemble_captures(records)
        plan = captures._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert len(list(shared_dir.iterdir())) == 1

        payloads = captures.where("response.record_type = 'response'").select(
            "response.payload"
        )
        assert_same_rows(
            payloads, list({((html or "").encode(),) for _, _, html in PAGES})
        )
    assert list(shared_dir.iterdir()) == []


def test_job_assembles_captures_without_shuffling_payloads(
    spark, tmp_path, monkeypatch, written_plans
):
    original_assemble = warc.assemble_captures
    shuffled_payloads = []

    def assemble_spy(records):
        shuffled_payloads.extend(
            row.payload for row in records.select("payload").collect()
        )
        return original_assemble(records)

    monkeypatch.setattr(warc, "assemble_captures", assemble_spy)
    result = jobs.warc_captures(spark, write_table(tmp_path, "pages", PAGES))
    assert_same_rows(result.drop("target_uri"), expected_pages(PAGES))
    assert [payload is None for payload in shuffled_payloads] == [True] * 3 * len(PAGES)
    # The archives are written once and read twice.
    assert "".join(written_plans).count("MapInArrow") == 3


def test_captures_from_edge_case_files_have_correct_payloads(like_a_cluster, tmp_path):
    spark, record = like_a_cluster, made_up_record
    files = [
        [
            record("request", "q1", "r1", block=b"posted"),
            record("conversion", "c", block=b"text"),
        ],
        [
            record("response", "r2", block=b"longer"),
            record("response", "r2", block=b"short"),
        ],
        [
            record("response", "r3", block=b"x" * (5 << 20)),
            record("response", "r1", block=b"one"),
        ],
        [
            record("response", "r1", block=b"1"),
            *[record("resource", "r4", block=b"same")] * 3,
        ],
        [
            record("response", None, block=b"no id"),
            record(None, "u", "r1", block=b"no type"),
        ],
        [
            record("revisit", "v1"),
            record("revisit", "v2", block=b"cut"),
            record("response", "r5"),
        ],
        [
            record("metadata", "m", "q1", block=b"notes"),
            record("request", "q2", "missing"),
        ],
        *([record("resource", f"s{index}", block=b"%d" % index)] for index in range(8)),
        [],
    ]
    for index, records in enumerate(files):
        (tmp_path / f"{index:02d}.warc").write_bytes(gzip.decompress(b"".join(records)))
    listing = warc.list_archives(spark, str(tmp_path))
    archives = listing.union(listing)

    captures = warc.read_captures(archives)
    expected = warc.assemble_captures(warc.read_records(archives))
    assert captures.dtypes == expected.dtypes
    assert_same_rows(captures, expected)
    payloads = dict(captures.select("capture_id", "response.payload").collect())
    actual = [
        payloads[capture_id]
        for capture_id in ("r1", "r2", "r4", "r5", "v1", "v2", "q2")
    ]
    assert actual == [b"one", b"short", b"same", b"", None, b"cut", None]


def test_payloads_are_fetched_in_size_bounded_batches(tmp_path):
    path = tmp_path / "a.warc.gz"
    blocks = [bytes([index]) * (2 << 20) for index in range(5)]
    path.write_bytes(
        b"".join(made_up_record("response", "r", block=block) for block in blocks)
    )
    locations = [
        {"archive": str(path), "position": i, "record_id": "r"}
        for i in range(len(blocks))
    ]

    batches = warc._with_payloads(iter([pa.record_batch({"response": locations})]))
    payload_batches = [batch["payload"].to_pylist() for batch in batches]
    assert payload_batches == [blocks[:2], blocks[2:4], blocks[4:]]


def test_archive_replaced_between_reads_raises(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        made_up_record("response", "r1", block=b"first")
    )
    captures = warc.read_captures(warc.list_archives(spark, str(tmp_path)))
    (tmp_path / "a.warc.gz").write_bytes(
        made_up_record("response", "r2", block=b"other")
    )
    with pytest.raises(Exception, match="a.warc.gz has changed"):
        captures.collect()


def test_small_payloads_are_not_deduplicated_and_files_roll_over(spark, tmp_path):
    pages = jobs.read_table(spark, write_table(tmp_path, "pages", PAGES), "pages")
    output_dir = str(tmp_path / "out dir")
    archives = warc.write_archives(
        pages, output_dir, min_revisit_bytes=1000, file_bytes=1
    )
    assert archives.count() == len(PAGES)

    records = warc.read_records(warc.list_archives(spark, output_dir))
    payloads = records.where("record_type = 'response'").select("payload")
    assert_same_rows(payloads, [((html or "").encode(),) for _, _, html in PAGES])


def test_links_are_resolved_in_both_directions_and_across_files(spark, tmp_path):
    def make_record(kind, name, *named):
        fields = {"WARC-Type": kind, "WARC-Record-ID": name}
        return compress_record(fields | {"WARC-Concurrent-To": " ".join(named)}, b"")

    first_file = [
        make_record("request", "q1"),
        make_record("metadata", "m2", "q2"),
        make_record("response", "r2"),
    ]
    second_file = [
        make_record("response", "r1", "q1"),
        make_record("metadata", "m1", "r1", "q1"),
        make_record("metadata", "m1", "r1", "q1"),
        make_record("request", "q2", "r2"),
        make_record("request", "q2b", "r2"),
        make_record("request", "q3", "missing"),
        make_record("warcinfo", "info"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(first_file))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(second_file)))

    captures = warc.assemble_captures(
        warc.read_records(warc.list_archives(spark, str(tmp_path)))
    )
    id_columns = [
        f"{part}.record_id" for part in ("request", "response", "metadata", "others")
    ]
    assert_same_rows(
        captures.select("capture_id", *id_columns).collect(),
        [
            ("r1", "q1", "r1", ["m1"], []),
            ("r2", "q2", "r2", ["m2"], ["q2b"]),
            ("q3", "q3", None, [], []),
            ("info", None, None, [], ["info"]),
        ],
    )


def test_links_are_resolved_in_five_shuffles(like_a_cluster, tmp_path, monkeypatch):
    built_dfs = []

    def build_without_storing(_, build):
        built_dfs.append(build())
        return built_dfs[-1]

    monkeypatch.setattr(warc, "store_outcome", build_without_storing)
    records = [("response", "r"), ("request", "q", "r"), ("metadata", "m", "q")]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(made_up_record(*record) for record in records)
    )
    warc.read_captures(warc.list_archives(like_a_cluster, str(tmp_path)))

    (resolved_links,) = built_dfs
    assert {row.record_id: row.root for row in resolved_links.collect()} == {
        "q": "r",
        "m": "r",
    }
    plan = (
        resolved_links._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .toString()
    )
    assert plan.count("Generate explode") == plan.count("ReusedExchange") == 1
    assert plan.count("- Exchange") == 5


def test_captures_with_null_or_duplicate_ids_are_preserved(like_a_cluster):
    rows = [
        ("r", "response", None),
        ("r", "response", None),
        # A response and a request share an ID: records referencing it follow the request's link.
        ("both", "response", []),
        ("both", "request", ["r"]),
        ("m", "metadata", ["both", None]),
        ("loop", "metadata", ["loop", "m"]),
        ("untyped", None, ["r"]),
        (None, "response", []),
        (None, "request", ["r"]),
    ]
    schema = "record_id string, record_type string, concurrent_to array<string>"
    captures = warc.assemble_captures(like_a_cluster.createDataFrame(rows, schema))
    id_columns = [f"{part}.record_id" for part in ("request", "metadata", "others")]
    assert_same_rows(
        captures.select("capture_id", "response.record_type", *id_columns).collect(),
        [
            ("r", "response", "both", ["m"], ["untyped"]),
            ("both", "response", None, [], []),
            ("loop", None, None, ["loop"], []),
            (None, None, None, [], []),
        ],
    )


def test_folded_and_repeated_header_fields_are_concatenated():
    raw_record = (
        b"WARC/1.0\r\nA: one\r\n two\r\na: three\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (record,) = parse_records(io.BytesIO(raw_record))
    assert (record.fields["a"], record.block) == ("one two three", b"hi")


# Deliberately malformed records.
@pytest.mark.parametrize(
    "text",
    [b"junk", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_malformed_record_raises(text):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(text)))
