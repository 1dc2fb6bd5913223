"""Snapshot discovery and loading over a stream of bucket objects.

The input is a streaming DataFrame with the listing's columns ``(object_key, size_bytes,
last_modified)`` — for example a file source over an object-notification feed written as
Parquet. A folder is emitted when its live completion marker arrives; ``dropDuplicates`` keeps one
state entry per folder (bounded by the number of deliveries), so a re-sent marker never emits twice,
and the file sink with a checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapline.functions.keys import LIVE_MODE, MARKER_NAME, marker_key, snapshot_folder
from snapline.plans import sync
from snapline.session import start_with_state_partitions
from snapline.sinks import Warehouse
from snapline.sinks.parquet_store import new_run_id
from snapline.sources.snapshot_scan import SnapshotTableError


def completion_markers(objects: DataFrame, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> DataFrame:
    """``(folder, marker_time)`` for each arriving live completion marker, once per folder."""
    keyed = objects.withColumn("folder", snapshot_folder("object_key"))
    markers = keyed.where(F.col("folder").isNotNull() & (F.col("object_key") == marker_key("folder", mode, marker)))
    return markers.select("folder", F.col("last_modified").alias("marker_time")).dropDuplicates(["folder"])


def start_complete_snapshots(
    objects: DataFrame,
    sink_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write completed folders to a Parquet sink (exactly once with the checkpoint)."""
    writer = (
        completion_markers(objects)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with start_with_state_partitions(objects.sparkSession, state_partitions):
        return writer.start()


def _sync_batch(bucket: str, store: Warehouse, options: sync.SyncOptions):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One row per completed folder of this micro-batch reaches the driver.
        for folder in [r["folder"] for r in batch.orderBy("folder").select("folder").collect()]:
            if sync.is_recorded(spark, store, folder):
                continue  # a replayed micro-batch or an already loaded folder: nothing to do
            newer = sync.carried_later(spark, bucket, options, sync.recorded_after(spark, store, folder))
            outcomes = sync.load_folder(spark, bucket, folder, store, new_run_id(), options, newer)
            if not (options.record_on_failure or sync.may_record(outcomes)):
                failed = ", ".join(f"{o.table_name}: {o.error}" for o in outcomes if o.outcome != "loaded")
                raise SnapshotTableError(f"{folder} was not loaded: {failed}")
            sync.record_snapshot(spark, store, folder, options.run_now())

    return handle


def start_sync_each_snapshot(
    objects: DataFrame,
    bucket: str,
    store: Warehouse,
    checkpoint_location: str,
    options: sync.SyncOptions | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Load every completed folder not yet in the ledger as its marker arrives; no purge.

    A folder that arrives after a newer one leaves the newer one's values alone. If a table can't be read, the
    query fails, and a restart tries the folder again; a table with bad keys is left out for its folder.
    Replays are harmless: a folder is skipped once the ledger has it, and each table publish is all or nothing.
    """
    options = options or sync.SyncOptions()
    writer = (
        completion_markers(objects, options.mode, options.marker)
        .writeStream.foreachBatch(_sync_batch(bucket, store, options))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with start_with_state_partitions(objects.sparkSession, state_partitions):
        return writer.start()


def read_object_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A file source over Parquet files of listing rows (e.g. an object-notification feed)."""
    schema = "object_key string, size_bytes bigint, last_modified timestamp_ntz"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
