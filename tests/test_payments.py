"""Payment reports on small rows (made up for the tests) with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from oracle import compare, duckdb_over
from snapline.plans import mart
from snapline.sinks.parquet_store import ParquetWarehouse
from snapline.specs import LOADED_TABLES, spec_for

T0 = dt.datetime(2024, 5, 1, 23, 0)
HOUR, WEEK = dt.timedelta(hours=1), dt.timedelta(days=7)
SECOND = dt.timedelta(seconds=1)


def test_reporting_mart_is_stored_and_replaced(spark, sf001, workdir):
    store = ParquetWarehouse(workdir, buckets=4)
    for name in LOADED_TABLES:
        store.initialise(spark.read.parquet(f"{sf001}/wh_{name}.parquet"), spec_for(name))
    mart.build_reporting_mart(spark, store)
    built = mart.build_reporting_mart(spark, store)
    ok, message = compare(built, duckdb_over(sf001), mart.REPORTING_MART_SQL)
    assert ok, message
