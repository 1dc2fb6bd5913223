"""More columns for a target in use, filled from the deliveries that were loaded into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.sinks.parquet_store import ParquetWarehouse, Version, new_run_id
from snapline.specs import CHARGES, TableSpec

#: The charges target with its customer and refunds.
WIDE_CHARGES = TableSpec(
    "charges", T.StructType([*CHARGES.schema.fields, T.StructField("customer_id", T.StringType()), T.StructField("amount_refunded", T.LongType())])
)


def last_single_rows(deliveries: DataFrame, loaded: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """``(key, columns)`` from the newest loaded delivery that holds a key exactly once.

    ``deliveries`` has ``snapshot`` beside the rows. One that repeats a key is passed over for it, even if the rows are equal.
    """
    given = deliveries.join(loaded.select(F.col("folder_name").alias("snapshot")).distinct(), "snapshot", "left_semi")
    single = given.groupBy(key, "snapshot").agg(F.count(F.lit(1)).alias("rows"), F.any_value(F.struct(*columns)).alias("row")).where("rows = 1")
    return single.groupBy(key).agg(F.max_by("row", "snapshot").alias("row")).select(key, *(f"row.{c}" for c in columns))


def widen_target(spark: SparkSession, store: ParquetWarehouse, old: TableSpec, wide: TableSpec, deliveries: DataFrame) -> Version:
    """Publish a target with more columns, all at once; rows and their other values stay as they are.

    From then on, read, stage and load it with ``wide``. Rows without a value in any loaded delivery have NULL there.
    Running it again changes nothing until more deliveries are loaded.
    """
    added = [c for c in wide.columns if c not in old.columns]
    values = last_single_rows(deliveries, store.read_ledger(spark), added, wide.key)
    return store.publish(spark, wide, lambda target: target.select(*old.columns).join(values, wide.key, "left"), new_run_id())
