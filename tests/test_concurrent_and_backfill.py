"""Publishes that overlap, and backfills next to deliveries that are loaded already."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from snapline.operators import sketches
from snapline.operators.merge import upsert
from snapline.plans import batch_reports, lake
from snapline.sinks.parquet_store import ParquetWarehouse
from snapline.specs import spec_for
from trees import delivery

NOW = dt.datetime(2024, 1, 30, 12)


@pytest.mark.parametrize("first, second", [("aaa", "bbb"), ("bbb", "aaa")])
def test_a_publish_during_another_one_loses_no_row(spark, workdir, first, second):
    spec = spec_for("products")
    store = ParquetWarehouse(os.path.join(workdir, "warehouse"), buckets=2)
    store.initialise(spark.createDataFrame([("prod_0", "old")], spec.schema), spec)
    batch = lambda key: spark.createDataFrame([(key, "new")], spec.schema)
    inner = []

    def merge(target):
        if not inner:
            inner.append(store.publish(spark, spec, lambda t: upsert(t, batch("prod_a")), first))
        return upsert(target, batch("prod_b"))

    store.publish(spark, spec, merge, second)
    assert sorted(r["id"] for r in store.read(spark, spec).collect()) == ["prod_0", "prod_a", "prod_b"]
    assert [v.number for v in store.versions("products")] == [1, 2, 3]
    assert len([d for d in os.listdir(os.path.join(workdir, "warehouse/tables/products")) if d.startswith("v")]) == 3


def test_every_stratum_is_sampled_at_its_share(spark):
    rows = spark.range(12_345).select(F.col("id"), F.when(F.col("id") < 100, "rare").when(F.col("id") < 350, None).otherwise("common").alias("status"))
    samples = []
    for seed in range(4):
        sample = sketches.stratified_sample(rows, 0.01, seed, "status", ["id"], parts=16)
        samples.append({r["id"] for r in sample.collect()})
        counts = {r["status"]: r["count"] for r in sample.groupBy("status").count().collect()}
        assert counts["rare"] == 1 and counts[None] in (2, 3) and counts["common"] in (119, 120)
    assert len(set.union(*samples)) > 400
    assert samples[0] == {r["id"] for r in sketches.stratified_sample(rows.repartition(5), 0.01, 0, "status", ["id"], parts=16).collect()}


def test_a_delivery_without_files_of_a_table_is_flagged(spark, workdir):
    tables = [("charges", 3), ("prices", 2)]
    keys, exported = [], {t: [] for t in batch_reports.EXPORTED_TABLES}
    for folder in ("2024010106", "2024010206"):
        keys.append((f"{folder}/livemode/coreapi_SUCCESS", 0))
        for table, count in tables:
            if (folder, table) != ("2024010206", "prices"):
                keys.append((f"{folder}/livemode/{table}/a.parquet", 10))
                exported[table] += [(folder, str(i)) for i in range(count)]
    spark.createDataFrame([(*k, NOW) for k in keys], "object_key string, size_bytes long, last_modified timestamp_ntz").write.parquet(f"{workdir}/snapshot_objects.parquet")
    for table, rows in exported.items():
        spark.createDataFrame(rows, "snapshot string, id string").write.parquet(f"{workdir}/snap_{table}.parquet")
    flagged = [(r["table_name"], r["folder"], r["files"], r["rows"]) for r in batch_reports.delivery_size_trend(spark, workdir).where("shrunk").collect()]
    assert flagged == [("prices", "2024010206", 0, 0)]


def test_history_reports_never_shuffle_by_delivery_alone(spark, sf001, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (batch_reports.charge_history_scd2, batch_reports.vanished_ids, batch_reports.charge_status_transitions, batch_reports.replay_snapshot_history):
            report(spark, sf001).explain("simple")
            plan = capsys.readouterr().out
            shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
            assert shuffles and not any(line.split("hashpartitioning(")[1].startswith("snapshot#") for line in shuffles)
            if report is batch_reports.charge_history_scd2:
                assert len(shuffles) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert lake.complete_deliveries(spark, sf001) == sorted(lake.complete_deliveries(spark, sf001))
