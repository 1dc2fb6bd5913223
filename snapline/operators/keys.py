"""Primary-key checks: NULL or repeated keys reject a batch (identical repeated rows included).

All checks are grouped aggregations, so Spark runs them as a partial (map-side) count followed by a
final count per key: a key repeated in a third of the rows still costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(batch: DataFrame, key: str = "id", by: tuple[str, ...] = ()) -> DataFrame:
    """One row per NULL or repeated key (per ``by`` group): ``*by, key, row_count``."""
    counts = batch.groupBy(*by, key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


@dataclass(frozen=True)
class KeyCheck:
    """Summary of a batch's keys, computed in one aggregation."""

    rows: int
    violating_rows: int
    null_keys: int
    repeated_keys: int

    @property
    def ok(self) -> bool:
        return self.violating_rows == 0

    def describe(self) -> str:
        return (
            f"primary key violated: {self.null_keys} row(s) with a NULL key, "
            f"{self.repeated_keys} key(s) repeated ({self.violating_rows} of {self.rows} rows)"
        )


def check_keys(batch: DataFrame, key: str = "id") -> KeyCheck:
    """Row count and key problems of a batch (one job; one small row reaches the driver)."""
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col(key).isNull() | (F.col("n") > 1)
    row = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("violating_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("repeated_keys"),
    ).collect()[0]
    return KeyCheck(int(row["rows"]), int(row["violating_rows"]), int(row["null_keys"]), int(row["repeated_keys"]))


def split_bad_keys(batch: DataFrame, key: str = "id", by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows whose key occurs once, and every copy of a NULL or repeated key.

    Quarantined rows carry ``reason`` 'null_id' or 'repeated_id'. The repeated keys are found by an
    aggregate and joined back, so no key's rows are ever gathered into one window partition.
    """
    bad_keys = (
        batch.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    keyed = batch.where(F.col(key).isNotNull())
    clean = keyed.join(bad_keys, [*by, key], "left_anti")
    repeated = keyed.join(bad_keys, [*by, key], "left_semi").withColumn("reason", F.lit("repeated_id"))
    nulls = batch.where(F.col(key).isNull()).withColumn("reason", F.lit("null_id"))
    return clean, repeated.unionByName(nulls)
