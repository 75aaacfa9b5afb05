"""Micro-batch helpers for exactly-once streaming writes to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from chartlake.session import SMALL_FILE_SETTINGS, is_local, session_settings
from chartlake.sources.tables import Table
from chartlake.workspace import expiring_steps

# Late rows must not be dropped by a watermark, so state is unbounded and must be kept off-heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Allows a stream reading from a table to continue after replaying an uncommitted batch.
_AVAILABLE_NOW_SETTINGS = {
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"
}

BATCHES_PER_COMPACTION = 50


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
    compact: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, label)`` for each micro-batch.

    The callback must pass the label when writing to ``table`` so that replays are idempotent. The
    checkpoint is stored inside the table's folder to keep the two in sync. Without an ``interval``
    the query processes the available data and stops; a restart resumes from the checkpoint.
    ``compact`` is called periodically to limit the read overhead of small writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has(label):
            # The write will be skipped, but Spark only commits state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        with expiring_steps(batch_df.sparkSession):
            write_batch(batch_df, label)
            if compact and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with session_settings(
        stream_df.sparkSession, _default_settings(stream_df.sparkSession)
    ):
        return writer.start(checkpointLocation=f"{table.path}/_progress")


def _default_settings(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for the config keys that the session has not set."""
    # Spark cannot coalesce streaming state partitions, and 200 is excessive in local mode.
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = SMALL_FILE_SETTINGS | _AVAILABLE_NOW_SETTINGS
    defaults |= local_settings if is_local(spark) else _CLUSTER_SETTINGS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, however late they arrive. Requires ``update`` output mode.

    Spark's streaming deduplication has no map-side combine, so all copies of a hot row would be
    shuffled to one task. An aggregation avoids that skew. A row is new if its minimum and maximum
    batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_at", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = (F.min("_at") == F.max("_at")).alias("_is_new")
    return grouped.agg(is_new).where("_is_new").drop("_is_new")
