"""Hourly charge volume by event time over a stream of charge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapline.operators.merge import upsert
from snapline.session import start_with_state_partitions
from snapline.sinks.parquet_store import ParquetWarehouse, new_run_id
from snapline.specs import TableSpec

HOURLY_SPEC = TableSpec(
    "hourly_charge_volume",
    T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("window_end", T.TimestampNTZType()),
            T.StructField("charges", T.LongType()),
            T.StructField("succeeded_amount", T.LongType()),
        ]
    ),
    key="window_start",
)


def hourly_volume(charges: DataFrame) -> DataFrame:
    """Per one-hour tumbling window of ``created``: rows and succeeded amount (0 when none).

    No watermark: rows created long before the others must still count, and the state is one
    row per hour that has charges, which grows with the time span, not with the volume.
    """
    succeeded_amount = F.when(F.col("status") == "succeeded", F.col("amount"))
    grouped = charges.where(F.col("created").isNotNull()).groupBy(F.window("created", "1 hour").alias("w"))
    return grouped.agg(
        F.count(F.lit(1)).alias("charges"), F.coalesce(F.sum(succeeded_amount), F.lit(0)).cast("bigint").alias("succeeded_amount")
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "charges",
        "succeeded_amount",
    )


def _merge_windows(store: ParquetWarehouse):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        run_id = f"{batch_id:010d}{new_run_id()[:4]}"
        staged = store.stage(spark, batch, HOURLY_SPEC, run_id)
        try:
            store.publish(spark, HOURLY_SPEC, lambda target: upsert(target, staged, HOURLY_SPEC.key), run_id)
        finally:
            store.clear_staging(HOURLY_SPEC.name, run_id)

    return handle


def start_hourly_volume(
    charges: DataFrame,
    store: ParquetWarehouse,
    checkpoint_location: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the hourly table in ``store``: each micro-batch upserts the windows it updated."""
    writer = (
        hourly_volume(charges)
        .writeStream.outputMode("update")
        .foreachBatch(_merge_windows(store))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with start_with_state_partitions(charges.sparkSession, state_partitions):
        return writer.start()
