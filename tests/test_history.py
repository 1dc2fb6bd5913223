"""History operators on small made-up deliveries, NULL and repeated ids included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapline.operators import history, merge

ROWS = "snapshot string, id string, status string"


def test_vanished_ids_and_transitions(spark):
    deliveries = ["d1", "d2", "d3"]
    rows = spark.createDataFrame(
        [("d1", "a", "pending"), ("d1", "b", "pending"), ("d1", None, "x"), ("d1", "b", "pending"),
         ("d2", "a", "succeeded"), ("d2", None, "x"), ("d3", "a", None), ("d3", "b", "failed")],
        ROWS,
    )
    vanished = sorted(tuple(r) for r in history.vanished_ids(rows, deliveries).collect())
    assert vanished == [("b", "d1", "d2")]  # NULL ids never count; b comes back in d3
    moves = sorted(tuple(r) for r in history.status_transitions(rows, deliveries).collect())
    assert moves == [("d1", "d2", "pending", "succeeded", 1), ("d2", "d3", "succeeded", None, 1)]


def test_replay_keeps_the_last_valid_delivery_per_key(spark):
    rows = spark.createDataFrame(
        [("d1", "a", "v1"), ("d2", "a", "v2"), ("d2", "b", "v2"), ("d3", "b", "bad"), ("d3", "b", "bad")],
        ROWS,
    )
    valid = sorted(r["snapshot"] for r in history.batches_with_clean_keys(rows).collect())
    assert valid == ["d1", "d2"]
    got = sorted(tuple(r) for r in history.replay_latest_values(rows, valid, ["id", "status"]).collect())
    assert got == [("a", "v2"), ("b", "v2")]


def test_version_history_closes_versions_on_change_and_absence(spark):
    times = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    delivered_at = F.array(*[F.lit(str(t)).cast("timestamp_ntz") for t in times])
    rows = spark.createDataFrame(
        [("a", "p", 1), ("a", "p", 2), ("a", "s", 3), ("a", "s", 4), ("b", None, 1), ("b", None, 3)],
        "id string, status string, seq int",
    )
    got = sorted(tuple(r) for r in merge.version_history(rows, delivered_at, ["id", "status"]).collect())
    assert got == [
        ("a", "p", times[0], times[2], False),
        ("a", "s", times[2], None, True),
        ("b", None, times[0], times[1], False),  # missing from delivery 2 ends the version
        ("b", None, times[2], times[3], False),
    ]
