"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.session import checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read again, so later steps and retries don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``(row, number)``: each row of ``df`` with a number that no other has, the same whenever it is read.

    Rows read from Parquet files have one, their place there; others are written first.
    """
    try:
        return df.select(F.struct("*").alias("row"), F.struct("_metadata.file_path", "_metadata.row_index").alias("number"))
    except AnalysisException:
        return saved(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")


@contextmanager
def settings(spark: SparkSession, **values: str):
    """Session settings for the time of a block; dots are written as double underscores."""
    wanted = {k.replace("__", "."): v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
