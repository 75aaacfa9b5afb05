"""Streaming queries whose results are independent of batch size, arrival order and restarts.

Each function starts a query and returns it. With an ``interval`` such as ``"5 minutes"`` the query
keeps running; without one it processes the available data and stops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    md5,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.dates import utc_day
from chartlake.functions.projection import JsonNode
from chartlake.incremental.history import StatusHistory
from chartlake.incremental.report import IncrementalReport
from chartlake.masking.policies import PUBLIC_ROLE, register_patient_masks
from chartlake.masking.views import mask_for_role
from chartlake.models.bundles import bundle_rows, is_condition, record_recency
from chartlake.models.conditions import conditions
from chartlake.models.patients import filter_non_null_patient_ids, patient_records
from chartlake.operators.skew import filter_by_keys
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.json_format import STRICT, JsonFormat
from chartlake.sources.stages import list_folder, assign_upload_ids, with_content
from chartlake.sources.tables import KeyedTable, Table
from chartlake.streaming.batches import deduplicate_stream, start_foreach_batch
from chartlake.workspace import materialize

_CONDITION_VERSION_COLUMNS = (
    "condition_id",
    "condition_cd",
    "condition_desc",
    "clinical_status",
    "onset_dttm",
    "abatement_dttm",
)
_MICROS_PER_HOUR = 3_600_000_000
_ARRIVAL_SCHEMA = (
    "upload_id bigint, file_name string, modified_at timestamp, size_bytes bigint"
)
_FIRST_UPLOAD_SCHEMA = "file struct<name: string, md5: string>, upload_id bigint"


def ingest_files(
    files: DataFrame,
    bronze: BronzeTable,
    file_format: JsonFormat = STRICT,
    interval: str | None = None,
) -> StreamingQuery:
    """Load files into bronze, deduplicating by name and content and quarantining invalid files."""
    loader = _DeduplicatingLoader(bronze, file_format)
    return start_foreach_batch(files, bronze.table, loader.load, interval)


def ingest_folder(
    folder: str,
    bronze: BronzeTable,
    file_format: JsonFormat = STRICT,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``ingest_files``, but poll a folder, detecting changes by modification time and size.

    Spark's file source reads each name only once, so it would miss overwritten files. Instead,
    each trigger lists the folder, records the new file versions, and reads only those.
    """
    spark = bronze.table.spark
    loader = _DeduplicatingLoader(bronze, file_format)
    arrivals = Table(
        spark, f"{bronze.table.path}/_arrivals", f"{_ARRIVAL_SCHEMA}, batch string"
    )

    def poll_folder(_: DataFrame, label: str) -> None:
        arrivals.compact_if_fragmented()
        new_files_df = assign_upload_ids(
            list_folder(spark, folder), arrivals.read()
        ).where("is_new")
        if not new_files_df.isEmpty():
            arrivals.append(
                new_files_df.drop("is_new").withColumn("batch", lit(label)), label
            )
        if arrivals.has(label):
            loader.load(
                with_content(arrivals.read().where(col("batch") == label), folder),
                label,
            )

    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_foreach_batch(trigger_df, bronze.table, poll_folder, interval)


class _DeduplicatingLoader:
    """Loads the first upload per file name and checksum, without shuffling file content.

    The selected ids are committed before the load under the same label, so a replayed batch
    selects the same uploads.
    """

    def __init__(self, bronze: BronzeTable, file_format: JsonFormat):
        self._bronze, self._format = bronze, file_format
        path = f"{bronze.table.path}/_first_uploads"
        self._firsts = Table(
            bronze.table.spark, path, f"{_FIRST_UPLOAD_SCHEMA}, batch string"
        )

    def load(self, files: DataFrame, label: str) -> None:
        self._firsts.compact_if_fragmented()
        dedup_key = struct(col("file_name").alias("name"), md5("content").alias("md5"))
        first_uploads_df = files.groupBy(dedup_key.alias("file")).agg(
            F.min("upload_id").alias("upload_id")
        )
        if self._firsts.exists():
            first_uploads_df = materialize(first_uploads_df)
            known_df = filter_by_keys(
                self._firsts.read(), first_uploads_df.select("file")
            )
            first_uploads_df = first_uploads_df.join(known_df, "file", "left_anti")
        self._firsts.append(first_uploads_df.withColumn("batch", lit(label)), label)
        selected_df = self._firsts.read().where(col("batch") == label)
        self._bronze.load_chosen(files, selected_df, self._format, label)


def append_conditions(
    bundles_df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated condition rows. A change of status or dates counts as a new row."""
    conditions_df = conditions(bundles_df, _CONDITION_VERSION_COLUMNS).select(
        "patient_id", *_CONDITION_VERSION_COLUMNS
    )
    deduped_df = deduplicate_stream(conditions_df)
    return start_foreach_batch(
        deduped_df, table, table.append, interval, "update", table.compact
    )


def upsert_masked_patients(
    bundles_df: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert current patient records by ``patient_id``, masked for the public role.

    Masked fields are never read from the documents, so they never reach the table or state store.
    """
    current_columns = ["patient_sex", "patient_city"]
    masks = register_patient_masks()
    patients_df = (
        filter_non_null_patient_ids(
            patient_records(bundles_df, ["patient_mrn", *current_columns])
        )
        .groupBy("patient_id")
        .agg(
            F.min("patient_mrn").alias("patient_mrn"),
            max_by(struct(*current_columns, "modified_at"), record_recency()).alias(
                "newest"
            ),
            count("*").alias("records"),
        )
        .select("patient_id", "patient_mrn", "newest.*", "records")
        .withColumns({column: lit(None).cast("string") for column in masks})
    )
    masked_df = mask_for_role(patients_df, masks, PUBLIC_ROLE)
    return start_foreach_batch(
        masked_df, table, table.upsert, interval, "update", table.compact
    )


def count_daily_arrivals(
    bundles_df: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
    late_hours: int = 24,
) -> StreamingQuery:
    """Upsert daily counts of bundles, entries and late arrivals by ``modified_day`` (UTC)."""
    count_fields = {
        "entries": JsonNode.length,
        "condition_entries": lambda entries: entries.where(is_condition).length(),
    }
    delay_micros = unix_micros("loaded_at") - unix_micros("modified_at")
    daily_df = (
        bundle_rows(bundles_df, count_fields)
        .groupBy(utc_day("modified_at").alias("modified_day"))
        .agg(
            count("*").alias("bundle_rows"),
            *(F.sum(name).alias(name) for name in count_fields),
            count_if(delay_micros > late_hours * _MICROS_PER_HOUR).alias("late_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return start_foreach_batch(
        daily_df, table, table.upsert, interval, "update", table.compact
    )


def update_report(
    bundles_df: DataFrame, report: IncrementalReport, interval: str | None = None
) -> StreamingQuery:
    """Update an incremental report from a stream of bundles."""
    return start_foreach_batch(
        bundles_df, report.ledger, report.add, interval, compact=report.compact
    )


def track_statuses(
    bundles_df: DataFrame, history: StatusHistory, interval: str | None = None
) -> StreamingQuery:
    """Update the clinical status history from a stream of bundles."""
    table = history.table
    return start_foreach_batch(
        bundles_df, table, history.add, interval, compact=table.compact
    )
