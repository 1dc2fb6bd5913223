"""A folder of exported tables, as the reports read it.

The folder holds one Parquet table per name: the bucket listing ``snapshot_objects``
``(object_key, size_bytes, last_modified)``, the delivered rows in table form ``snap_<table>``
(``snapshot``, ``file_name``, then the exported columns), the warehouse targets ``wh_<table>``, the
ledger ``loaded_snapshots`` and the catalog description ``catalog_tables``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.operators import snapshots as snaps
from snapline.sources.storage import spark_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(spark_path(tables_dir, f"{name}.parquet"))


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "snapshot_objects")


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "loaded_snapshots")


def listing_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """The day the listing was taken: the date of its newest object (the retention "today")."""
    row = listing(spark, tables_dir).agg(F.max("last_modified").alias("m")).collect()[0]
    if row["m"] is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return row["m"].date()


def latest_delivery(spark: SparkSession, tables_dir: str) -> str | None:
    """Name of the newest complete delivery in the listing."""
    return snaps.latest_folder(listing(spark, tables_dir))


def complete_deliveries(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the complete deliveries, in order.

    There are about two a day. As literals they reach the scans as pushed filters, and no table is
    shuffled by delivery to be joined with a list.
    """
    return [r["folder"] for r in snaps.complete_snapshots(listing(spark, tables_dir)).collect()]


def delivery(spark: SparkSession, tables_dir: str, table: str, snapshot: str | None = None) -> DataFrame:
    """Rows of one exported table in one delivery (the latest complete one by default).

    The snapshot is a literal, so the filter reaches the Parquet scan as a pushed predicate.
    """
    snapshot = snapshot if snapshot is not None else latest_delivery(spark, tables_dir)
    rows = read(spark, tables_dir, f"snap_{table}")
    return rows.where(F.col("snapshot") == F.lit(snapshot))


def data_columns(df: DataFrame) -> list[str]:
    """The exported columns of a ``snap_*`` table (everything after ``file_name``)."""
    cols = df.columns
    return cols[cols.index("file_name") + 1 :]
