"""Streaming operators on small feeds with a restart, and the JDBC warehouse on embedded Derby."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from snapline.sinks.parquet_store import ParquetWarehouse
from snapline.streaming import snapshots as stream_snaps
from snapline.streaming import volume
from trees import delivery

LISTING = pa.schema([("object_key", pa.string()), ("size_bytes", pa.int64()), ("last_modified", pa.timestamp("us"))])
T = dt.datetime(2024, 1, 30, 6, 30)


def feed(path: str, i: int, rows: list[tuple]) -> None:
    os.makedirs(path, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(LISTING.names, r)) for r in rows], schema=LISTING)
    pq.write_table(table, os.path.join(path, f"{i:04d}.parquet"))
    os.utime(os.path.join(path, f"{i:04d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_markers_emit_each_folder_once_across_restarts(spark, workdir):
    source, sink, ckpt = (os.path.join(workdir, p) for p in ("src", "sink", "ckpt"))
    feed(source, 0, [("2024013006/livemode/charges/a.parquet", 9, T), ("2024013006/livemode/coreapi_SUCCESS", 0, T)])
    feed(source, 1, [("2024013018/testmode/coreapi_SUCCESS", 0, T), ("20240130/livemode/coreapi_SUCCESS", 0, T)])
    run(stream_snaps.start_complete_snapshots(stream_snaps.read_object_stream(spark, source), sink, ckpt))
    # after a restart: a re-sent marker and a new one
    feed(source, 2, [("2024013006/livemode/coreapi_SUCCESS", 0, T), ("2024013018/livemode/coreapi_SUCCESS", 0, T)])
    run(stream_snaps.start_complete_snapshots(stream_snaps.read_object_stream(spark, source), sink, ckpt))
    got = sorted(r["folder"] for r in spark.read.parquet(sink).collect())
    assert got == ["2024013006", "2024013018"]


def test_hourly_volume_counts_old_rows(spark, workdir):
    schema = "id string, status string, amount bigint, created timestamp_ntz"
    rows = [
        ("a", "succeeded", 5, dt.datetime(2024, 1, 30, 6, 59)),
        ("b", "failed", 7, dt.datetime(2024, 1, 30, 6, 1)),
        ("c", "succeeded", None, dt.datetime(2024, 1, 30, 7, 0)),
        ("d", "succeeded", 3, dt.datetime(2019, 3, 1, 0, 30)),  # years older than the rest
    ]
    source = os.path.join(workdir, "src")
    store = ParquetWarehouse(os.path.join(workdir, "wh"), buckets=2)
    ckpt = os.path.join(workdir, "ckpt")
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        run(volume.start_hourly_volume(stream, store, ckpt))
    got = sorted(tuple(r) for r in store.read(spark, volume.HOURLY_SPEC).collect())
    assert got == [
        (dt.datetime(2019, 3, 1, 0), dt.datetime(2019, 3, 1, 1), 1, 3),
        (dt.datetime(2024, 1, 30, 6), dt.datetime(2024, 1, 30, 7), 2, 5),
        (dt.datetime(2024, 1, 30, 7), dt.datetime(2024, 1, 30, 8), 1, 0),
    ]
