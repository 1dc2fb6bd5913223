"""Data-quality profiles of delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(rows: DataFrame, key: str = "id") -> DataFrame:
    """Per snapshot: rows, distinct non-NULL keys, NULL keys and distinct files.

    Two plain aggregations instead of one with two exact distinct counts (which would make Spark
    expand every row once per distinct before the shuffle): per (snapshot, key), then per snapshot;
    and per (snapshot, file), which is small.
    """
    per_key = rows.groupBy("snapshot", key).agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.groupBy("snapshot").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.col(key)).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_ids"),
    )
    files = rows.groupBy("snapshot", "file_name").agg(F.lit(1).alias("_f")).groupBy("snapshot").agg(
        F.count(F.col("file_name")).alias("files")
    )
    return keys.join(files, "snapshot").select(
        "snapshot", F.col("row_count").cast("bigint").alias("row_count"), "distinct_ids",
        F.col("null_ids").cast("bigint").alias("null_ids"), "files"
    )


def null_profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, null_count, row_count)`` for each column, from one aggregation pass."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stacked = agg.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)])
        ).alias("_c"),
    )
    return stacked.select("_c.column_name", "_c.null_count", F.col("_rows").alias("row_count"))
