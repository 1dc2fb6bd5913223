"""Schema inventory of a delivery read from its Parquet footers, not from any catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyarrow import fs as pafs

from snapline.functions.keys import LIVE_MODE
from snapline.sources.snapshot_scan import INT96, file_footers, table_files
from snapline.sources.storage import resolve


def delivery_tables(root: str, folder: str, mode: str = LIVE_MODE) -> list[str]:
    """Table folders directly under ``<folder>/<mode>/``."""
    filesystem, base = resolve(root)
    try:
        entries = filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}/{mode}", recursive=False))
    except FileNotFoundError:
        return []
    return sorted(e.base_name for e in entries if e.type == pafs.FileType.Directory and not e.base_name.startswith(("_", ".")))


def schema_inventory(spark: SparkSession, root: str, folder: str, mode: str = LIVE_MODE) -> DataFrame:
    """Per (table, column): its type, how many files carry it and the table's file count.

    Footers of every ``.parquet`` file directly in each table folder are read in executor tasks.
    """
    files = []
    for table in delivery_tables(root, folder, mode):
        files.extend(f"{folder}/{mode}/{table}/{f}" for f in table_files(root, folder, table, mode))
    footers = file_footers(spark, root, files).withColumn("table_name", F.split("file", "/").getItem(2)).replace(INT96, "timestamp", "data_type")
    totals = footers.groupBy("table_name").agg(F.countDistinct("file").alias("total_files"))
    per_column = footers.groupBy("table_name", "column_name").agg(
        F.first("data_type").alias("data_type"),
        F.countDistinct("data_type").alias("_types"),
        F.countDistinct("file").alias("files"),
    )
    return per_column.join(totals, "table_name").select(
        "table_name",
        "column_name",
        F.when(F.col("_types") == 1, F.col("data_type")).otherwise(F.lit("mixed")).alias("data_type"),
        "files",
        "total_files",
    )
