"""Plan checks: pruned scans, no Python on the table path, one shuffle per upsert, top-k shapes."""

from __future__ import annotations

import os
from snapline.operators.merge import upsert
from snapline.plans import batch_reports
from snapline.sinks.parquet_store import ParquetWarehouse
from snapline.sources.snapshot_scan import read_conformed
from snapline.specs import spec_for
from trees import basic_tables, delivery


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_projection_prunes_the_scan_and_pushes_the_snapshot(spark, sf001, capsys):
    text = plan_of(batch_reports.project_charges(spark, sf001), capsys)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "amount" in read_schema and "description" not in read_schema and "metadata" not in read_schema
    assert "PushedFilters" in text and "EqualTo(snapshot" in text


def test_load_path_has_no_python(spark, workdir, capsys):
    delivery(workdir, "2024013006", basic_tables())
    text = plan_of(read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges")), capsys)
    assert "Python" not in text and "ArrowEval" not in text


def test_upsert_against_a_bucketed_target_shuffles_only_the_batch(spark, workdir, capsys):
    spec = spec_for("prices")
    store = ParquetWarehouse(os.path.join(workdir, "wh"), buckets=4)
    store.initialise(spark.createDataFrame([(f"price_{i}", "prod_1") for i in range(100)], spec.schema), spec)
    batch = spark.createDataFrame([(f"price_{i}", "prod_2") for i in range(50, 150)], spec.schema)
    text = plan_of(upsert(store.read(spark, spec), batch), capsys)
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1, text
    assert "Bucketed: true" in text


def test_staged_batch_needs_no_shuffle_for_key_check_or_upsert(spark, workdir, capsys):
    spec = spec_for("prices")
    store = ParquetWarehouse(os.path.join(workdir, "wh"), buckets=4)
    store.initialise(spark.createDataFrame([(f"price_{i}", "prod_1") for i in range(100)], spec.schema), spec)
    staged = store.stage(spark, spark.createDataFrame([(f"price_{i}", "prod_2") for i in range(50, 150)], spec.schema), spec, "run1")
    merged = upsert(store.read(spark, spec), staged)
    assert plan_of(merged, capsys).split("\n\n")[0].count("Exchange") == 0
    check = staged.groupBy("id").count()
    assert plan_of(check, capsys).split("\n\n")[0].count("Exchange") == 0
    store.apply_batch(spark, spec, staged, "run1")
    store.clear_staging("prices", "run1")
    assert sorted(r["id"] for r in store.read(spark, spec).collect()) == sorted(f"price_{i}" for i in range(150))
    assert not os.path.exists(store.staging_path("prices", "run1"))
