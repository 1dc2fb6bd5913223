"""The sync job on small trees: outcomes, key rules, upsert semantics, ledger and retention."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from snapline.sinks.parquet_store import ParquetWarehouse
from trees import  basic_tables, delivery, write

TODAY = dt.date(2024, 1, 30)
NOW = dt.datetime(2024, 1, 30, 12, 0, 0)


@pytest.fixture
def bucket(workdir):
    return os.path.join(workdir, "bucket")


@pytest.fixture
def store(workdir):
    return ParquetWarehouse(os.path.join(workdir, "warehouse"), buckets=4)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_command_line_sync_then_noop(spark, bucket, workdir, capsys):
    from snapline.__main__ import main

    delivery(bucket, "2024013006", basic_tables())
    args = ["sync", "--bucket", bucket, "--warehouse", os.path.join(workdir, "cli-wh"), "--today", "2024-01-30",
            "--now", "2024-01-30T12:00:00"]
    assert main(args, spark) == 0
    assert "status=success folder=2024013006" in capsys.readouterr().out
    assert main(args, spark) == 0
    assert "status=already_processed" in capsys.readouterr().out
