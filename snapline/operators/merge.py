"""Keyed merges: the upsert every target uses, and the change views around it.

``upsert`` takes the batch row for every batch key and the target row for every other key. It replaces
every non-key column of matching keys (an incoming NULL overwrites a stored value), inserts new
keys and keeps the rest; it is idempotent. It is only valid for a batch whose keys passed
:func:`snapline.operators.keys.check_keys`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows for batch keys, target rows for the other keys.

    Expressed as one full outer join on the key: when the target is a table bucketed by the key,
    Spark reads it without an exchange and shuffles only the batch, and the result keeps the
    target's bucketing when written back.
    """
    columns = target.columns
    values = [c for c in columns if c != key]
    b = batch.select(key, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_batch"))
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in values])
    joined = t.join(b, key, "full_outer")
    return joined.select(
        key, *[F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in values]
    )


def upsert_by_union(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """The same upsert as an anti-join plus union (target rows whose key is absent, then the batch)."""
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def _differs(left: str, right: str) -> Column:
    return ~F.col(left).eqNullSafe(F.col(right))


def compare_to_target(target: DataFrame, batch: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Full outer join of batch and target on the key, with a per-column 'changed' flag.

    Output: ``key``, ``in_batch``, ``in_target`` and ``changed_<col>`` for each non-key column
    (NULL equals NULL).
    """
    values = [c for c in columns if c != key]
    b = batch.select(key, *[F.col(c).alias(f"b_{c}") for c in values]).withColumn("in_batch", F.lit(True))
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in values]).withColumn("in_target", F.lit(True))
    joined = b.join(t, key, "full_outer")
    return joined.select(
        key,
        F.coalesce("in_batch", F.lit(False)).alias("in_batch"),
        F.coalesce("in_target", F.lit(False)).alias("in_target"),
        *[_differs(f"b_{c}", f"t_{c}").alias(f"changed_{c}") for c in values],
    )


def change_summary(target: DataFrame, batch: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """One row: inserted, updated, unchanged and kept key counts for applying the batch."""
    cmp = compare_to_target(target, batch, columns, key)
    values = [c for c in columns if c != key]
    any_change = reduce(lambda a, b: a | b, [F.col(f"changed_{c}") for c in values], F.lit(False))
    both = F.col("in_batch") & F.col("in_target")
    return cmp.agg(
        F.count(F.when(F.col("in_batch") & ~F.col("in_target"), 1)).alias("inserted"),
        F.count(F.when(both & any_change, 1)).alias("updated"),
        F.count(F.when(both & ~any_change, 1)).alias("unchanged"),
        F.count(F.when(~F.col("in_batch") & F.col("in_target"), 1)).alias("kept"),
    )


def change_log(target: DataFrame, batch: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """Per batch key that is new or changed: ``key, change_type, changed_columns`` (declared order)."""
    cmp = compare_to_target(target, batch, columns, key).where("in_batch")
    values = [c for c in columns if c != key]
    changed = F.filter(
        F.array(*[F.when(F.col(f"changed_{c}"), F.lit(c)) for c in values]), lambda x: x.isNotNull()
    )
    rows = cmp.select(
        key,
        F.when(~F.col("in_target"), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        F.when(~F.col("in_target"), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return rows.where((F.col("change_type") == "insert") | (F.size("changed_columns") > 0))


def version_history(rows: DataFrame, delivered_at: Column, columns: list[str], key: str = "id") -> DataFrame:
    """SCD type 2: one row per version of each key across an ordered series of deliveries.

    ``delivered_at`` is the array of delivery times; ``rows`` holds the key, the value columns and
    ``seq``, the place of the row's delivery in that array, from 1. A version is a maximal run of consecutive deliveries with
    equal values (NULL equals NULL); a key missing from a delivery ends its version there, so
    ``valid_to`` is the time of the first delivery after the run, NULL when the run reaches the last.
    The rows are shuffled once, by key; a key's history has one row per delivery.
    """
    values = [c for c in columns if c != key]
    rows = rows.select(key, *values, "seq").repartition(key).dropDuplicates()
    w = Window.partitionBy(key).orderBy("seq")
    continues = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in values],
        F.lag("seq").over(w) == F.col("seq") - 1,
    )
    starts = rows.withColumn("_start", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    numbered = starts.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = numbered.groupBy(key, "_version").agg(
        *[F.first(c).alias(c) for c in values],
        F.min("seq").alias("_first_seq"),
        F.max("seq").alias("_last_seq"),
    )
    time = lambda place: F.get(delivered_at, place.cast("int"))
    return grouped.select(
        key, *values, time(F.col("_first_seq") - 1).alias("valid_from"), time(F.col("_last_seq")).alias("valid_to"),
        (F.col("_last_seq") >= F.size(delivered_at)).alias("is_current"),
    )
