"""Write pages to WARC archives and assemble WARC records into captures.

A capture groups the records of one HTTP transaction: a request, its response (or a revisit record
for a duplicate response) and metadata. The records are linked only by ``WARC-Concurrent-To`` and
may appear in any order or in different files, so they are assembled with joins.
"""

import base64
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from chartlake.llm.files import new_file
from chartlake.llm.frames import (
    limit_arrow_batch_size,
    shuffle_cleanup,
    store,
    store_outcome,
)
from chartlake.llm.warc_format import Record, compress_record, parse_records
from chartlake.operators.skew import (
    salted_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from chartlake.sources.paths import resolve_arrow_path
from chartlake.workspace import expiring_steps

_MANIFEST = "_manifest"
_RESPONSE_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "archive": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "position": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one capture per (``page_id``, ``url``, ``html``) row and return each file's ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest page ID gets the response record and the
    rest get revisit records. Null IDs sort lowest, and ties are broken by the greatest URL.
    Duplicate rows produce separate captures. A null URL is written as ``about:blank``, and other
    columns are ignored.

    Output files are listed in the Parquet table ``_manifest``, which must not already exist in
    ``folder``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            _serialize_capture(row, date)
            for batch in batches
            for row in batch.to_pylist()
        )
        for file_index, first_capture in zip(count(), captures):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
            )
            with new_file(folder, file_name) as sink:
                for capture in chain([first_capture], captures):
                    sink.write(capture)
                    if sink.tell() >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{file_name}"}])

    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    with expiring_steps(spark), shuffle_cleanup(spark):
        paths = _plan_captures(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string"
        )
        paths.write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in ``folder``."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def read_records(
    archives: DataFrame, with_payload: bool = True, defer_answers: bool = False
) -> DataFrame:
    """Read the files in the ``path`` column into one row per WARC record.

    Each file is streamed by a single task. ``head`` holds the block's HTTP headers or named fields.
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the rest of the block,
    which is also returned if ``with_payload`` is set. A corrupt file fails the job with an error
    that includes its path.

    With ``defer_answers``, the payloads of response, revisit and resource records are omitted, and
    an extra ``position`` column gives the record's index in its file for loading them later.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from _read_record_batches(path, with_payload, defer_answers)

    schema = archives.sparkSession.createDataFrame(_RECORD_SCHEMA.empty_table()).schema
    paths = archives.select("path").repartitionByRange(
        get_shuffle_partitions(archives), "path"
    )
    records = paths.mapInArrow(read_partition, schema)
    return records if defer_answers else records.drop("position")


def read_captures(archives: DataFrame) -> DataFrame:
    """Return the rows of ``assemble_captures(read_records(archives))`` with far less shuffling.

    Response payloads make up most of an archive, so captures are assembled without them. The
    captures are then partitioned by response file, and each file is re-read to attach the payloads.
    """
    limit_arrow_batch_size(archives.sparkSession)
    # Reuse the first read's partition IDs; hash partitioning would give some tasks several files.
    records = read_records(archives, defer_answers=True).withColumn(
        "task", spark_partition_id()
    )
    partition_id = coalesce("response.task", F.hash("capture_id"))
    captures = (
        assemble_captures(records)
        .repartitionById(get_shuffle_partitions(archives), partition_id)
        .sortWithinPartitions("response.archive", "response.position")
    )

    def drop_location(record: Column) -> Column:
        return record.dropFields("position", "task")

    schema = StructType(list(captures.schema)).add("payload", "binary")
    return captures.mapInArrow(_with_payloads, schema).select(
        "capture_id",
        drop_location(col("request")).alias("request"),
        drop_location(col("response"))
        .withField("payload", col("payload"))
        .alias("response"),
        transform("metadata", drop_location).alias("metadata"),
        transform("others", drop_location).alias("others"),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into nested rows of ``capture_id``, ``request``, ``response`` and ``metadata``.

    Links are treated as undirected because crawlers differ in which record references which, and
    metadata may link to its response through the request. A record with no resolvable link forms
    its own capture, with the other fields null or empty. Records are deduplicated by ID. Additional
    requests and records of other types go in ``others``.

    Links are resolved first using only IDs, and the shuffle files of those joins are removed before
    the single shuffle of response payloads. To avoid materializing those payloads, ``records`` is
    evaluated twice, so it must be deterministic. If the payloads are deferred, as in
    ``read_captures``, it is evaluated only once.
    """
    warc_type = col("record_type")
    level = (
        when(warc_type.isin(*_RESPONSE_TYPES), 0)
        .when(warc_type == "request", 1)
        .otherwise(2)
    )
    is_deferred = "position" in records.columns
    if is_deferred:
        records = store(records)

    def resolve_roots() -> DataFrame:
        materialized = (
            records if is_deferred else store(_prune_response_fields(records, level))
        )
        return _resolve_related_records(materialized, level)

    def collect_unique(condition: Column) -> Column:
        matches = sort_array(collect_set(when(condition, struct(*records.columns))))
        ids = matches["record_id"]
        return F.filter(
            matches, lambda x, i: ~x["record_id"].eqNullSafe(get(ids, i - 1))
        )

    related_records = store_outcome(records.sparkSession, resolve_roots)
    requests = collect_unique(level == 1)
    is_metadata = warc_type.eqNullSafe("metadata")
    extra_requests = F.slice(requests, 2, size(requests))
    is_response = (level == 0) & col("record_id").isNotNull()
    return (
        related_records.unionByName(records.where(level == 0), allowMissingColumns=True)
        .groupBy(coalesce("root", "record_id").alias("capture_id"))
        .agg(
            get(requests, 0).alias("request"),
            F.min(when(is_response, struct(*records.columns))).alias("response"),
            collect_unique(is_metadata).alias("metadata"),
            concat(extra_requests, collect_unique((level == 2) & ~is_metadata)).alias(
                "others"
            ),
        )
    )


def archived_pages(captures: DataFrame) -> DataFrame:
    """Extract page metadata from captures written by ``write_archives``.

    Size and digest are computed from the assembled payload, falling back to the read-time values
    for records read without payloads. A revisit gets both, along with ``refers_to``, from the
    response it references.
    """
    payload = col("response.payload")
    page_id = regexp_extract(get("metadata", 0)["head"], r"page-id: (-?\d+)", 1)
    pages = store(
        captures.select(
            page_id.try_cast("long").alias("page_id"),
            coalesce(length(payload), "response.payload_bytes").alias("payload_bytes"),
            F.sha1(payload).alias("sha1"),
            "response.payload_digest",
            "response.record_type",
            col("response.refers_to").alias("original"),
            "request.target_uri",
            "capture_id",
        )
    )
    pages = pages.withColumn(
        "payload_digest", coalesce(_base32(col("sha1")), "payload_digest")
    )
    responses = pages.where("record_type = 'response'")
    originals = responses.select(
        col("capture_id").alias("original"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = pages.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = salted_join(revisits, originals, ["original"], "capture_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "target_uri",
    )


def _prune_response_fields(records: DataFrame, level: Column) -> DataFrame:
    """For records at ``level`` 0, null out the columns that link resolution does not need."""
    pruned_cols = records.drop("record_id", "record_type", "concurrent_to").columns
    return records.withColumns(
        {name: when(level > 0, col(name)) for name in pruned_cols}
    )


def _resolve_related_records(records: DataFrame, level: Column) -> DataFrame:
    """Return the records above ``level`` 0 with the ``root`` ID that their links resolve to.

    Records with the same parent end up adjacent, so their shared IDs and URI compress well.
    ``records`` is read more than once and should be materialized.
    """
    levels = records.select("record_id", "concurrent_to", level.alias("level"))
    targets = levels.select(
        col("record_id").alias("other"), col("level").alias("other_level")
    )
    links = levels.withColumn("other", explode("concurrent_to")).join(targets, "other")
    endpoints = (
        struct("level", col("record_id").alias("id")),
        struct(col("other_level").alias("level"), col("other").alias("id")),
    )
    parents = (
        links.where(col("level") != col("other_level"))
        .groupBy(greatest(*endpoints)["id"].alias("record_id"))
        .agg(F.min(least(*endpoints))["id"].alias("parent"))
    )
    # Both joins reuse the shuffle that computes the parents. Each unlinked record is its own root,
    # which avoids skew from a null join key.
    return (
        records.where(level > 0)
        .join(parents.toDF("record_id", "root"), "record_id", "left")
        .withColumn("root", coalesce("root", "record_id"))
        .join(parents.toDF("root", "lower_root"), "root", "left")
        .select(*records.columns, coalesce("lower_root", "root").alias("root"))
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, 40 bits at a time."""
    chunks = (conv(substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10))
    digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per capture to write. A null ``payload`` marks a revisit of ``original``.

    Originals are selected on narrow rows, and payloads are deduplicated before the shuffle.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    # SHA-1 has known collisions, so deduplicate on SHA-256.
    content_hash = sha2(payload, 256).alias("content")
    small_payload = when(length(payload) < min_revisit_bytes, payload).alias("payload")

    hashed = pages.select(
        page_id, url, content_hash, F.sha1(payload).alias("sha1"), small_payload
    )
    counts = hashed.groupBy(*hashed.columns).count()
    captures = store(
        counts.withColumn("copy", explode(sequence(lit(1), "count"))).select(
            "content",
            "sha1",
            "payload",
            struct("page_id", "url", "copy").alias("capture"),
        )
    )
    annotated = store(
        with_group_aggregates(
            captures, ["content"], "capture", original=F.max("capture")
        )
    )
    is_original = col("capture").eqNullSafe(col("original"))
    payloads = pages.select(content_hash, payload.alias("payload")).dropDuplicates(
        ["content"]
    )
    originals = payloads.join(annotated.where(is_original).drop("payload"), "content")
    return originals.unionByName(annotated.where(~is_original))


def _serialize_capture(row: dict, date: str) -> bytes:
    """Serialize a planned capture as request, response (or revisit) and metadata records."""
    capture = row["capture"]
    original = row["original"]
    uri = _uri(capture)
    response_id = _record_id(row, capture, date, "answer")

    def encode(
        warc_type: str, record_id: str, content_type: str, block: bytes, extra: dict
    ) -> bytes:
        common_fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        fields = {
            **common_fields,
            "WARC-Target-URI": uri,
            **extra,
            "Content-Type": content_type,
        }
        return compress_record(fields, block)

    def encode_related(warc_type: str, content_type: str, text: str) -> bytes:
        link = {"WARC-Concurrent-To": response_id}
        return encode(
            warc_type,
            _record_id(row, capture, date, warc_type),
            content_type,
            text.encode(),
            link,
        )

    headers = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}"
    }
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    warc_type = "revisit" if row["payload"] is None else "response"
    if warc_type == "response":
        message += b"Content-Length: %d\r\n\r\n%b" % (
            len(row["payload"]),
            row["payload"],
        )
    else:
        message += b"\r\n"
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(row, original, date, "answer")
        headers["WARC-Refers-To-Target-URI"] = _uri(original)
        headers["WARC-Refers-To-Date"] = date

    host, _, path = uri.partition("#")[0].partition("//")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = (
        "" if capture["page_id"] is None else f"page-id: {capture['page_id']}\r\n"
    )
    return (
        encode_related("request", "application/http; msgtype=request", request)
        + encode(
            warc_type,
            response_id,
            "application/http; msgtype=response",
            message,
            headers,
        )
        + encode_related("metadata", "application/warc-fields", metadata)
    )


def _uri(capture: dict) -> str:
    return quote(capture["url"] or "about:blank", safe=_URI_CHARACTERS)


def _record_id(row: dict, capture: dict, date: str, role: str) -> str:
    """Build a deterministic version 8 UUID for a record, so IDs are stable across retries."""
    digest = hashlib.sha256(
        f"{row['content']} {capture} {date} {role}".encode()
    ).hexdigest()
    groups = (
        digest[:8],
        digest[8:12],
        f"8{digest[12:15]}",
        f"8{digest[15:18]}",
        digest[18:30],
    )
    return f"<urn:uuid:{'-'.join(groups)}>"


def _enumerate_records(path: str) -> Iterator[tuple[int, str, Record]]:
    """Yield (index, ID, record) for each record in a file, generating an ID if it is missing."""
    filesystem, fs_path = resolve_arrow_path(path)
    try:
        with io.BufferedReader(
            filesystem.open_input_stream(fs_path), 1 << 20
        ) as stream:
            for index, record in enumerate(parse_records(stream)):
                yield index, record.fields.get(
                    "warc-record-id"
                ) or f"{path}#{index}", record
    except (ValueError, OSError) as error:
        raise ValueError(f"cannot read the archive {path}: {error}") from error


def _read_record_batches(
    path: str, with_payload: bool, defer_answers: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for index, record_id, record in _enumerate_records(path):
        get_field = record.fields.get
        head, payload = record.head_and_payload()
        has_payload = payload or get_field("warc-type") in ("response", "resource")
        digest = (
            base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if has_payload
            else None
        )
        needs_payload = has_payload and with_payload
        is_deferred = (
            needs_payload
            and defer_answers
            and get_field("warc-type") in _RESPONSE_TYPES
        )
        rows.append(
            {
                "archive": path,
                "record_id": record_id,
                "record_type": get_field("warc-type"),
                "target_uri": get_field("warc-target-uri"),
                "date": get_field("warc-date"),
                "concurrent_to": get_field("warc-concurrent-to", "").split(),
                "refers_to": get_field("warc-refers-to"),
                "head": head.decode("utf-8", "replace"),
                "payload_bytes": len(payload) if has_payload else None,
                "payload_digest": digest,
                "payload": payload if needs_payload and not is_deferred else None,
                "position": index if is_deferred else None,
            }
        )
        batch_bytes += len(record.block) + sum(map(len, record.fields.values()))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _with_payloads(captures: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach each response's deferred ``payload``. Input must be sorted by file and position."""
    current_path, records = None, iter(())
    for batch in captures:
        fields = ("archive", "position", "record_id")
        locations = zip(
            *(pc.struct_field(batch["response"], name).to_pylist() for name in fields)
        )
        payloads, batch_bytes = [], 0
        for end, (path, position, record_id) in enumerate(locations, 1):
            if position is None:
                payloads.append(None)
            else:
                if path != current_path:
                    current_path = path
                    records = _enumerate_records(path)
                payloads.append(_read_payload_at(records, path, position, record_id))
                batch_bytes += len(payloads[-1])
            if batch_bytes >= _BATCH_BYTES or end == len(batch):
                chunk = batch[end - len(payloads) : end]
                column = pa.array(payloads, pa.binary())
                yield pa.record_batch(
                    [*chunk.columns, column], [*chunk.schema.names, "payload"]
                )
                payloads, batch_bytes = [], 0


def _read_payload_at(
    records: Iterator[tuple[int, str, Record]], path: str, position: int, record_id: str
) -> bytes:
    """Advance to the record at ``position`` and return its payload. Its ID must be unchanged."""
    for index, current_id, record in records:
        if (index, current_id) == (position, record_id):
            return record.head_and_payload()[1]
    raise ValueError(f"the archive {path} has changed since its records were read")
