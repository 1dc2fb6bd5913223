"""Operators across a series of deliveries: vanished ids, status transitions, replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delivery_number(deliveries: list[str], snapshot: str = "snapshot") -> Column:
    """Place of a row's delivery in an ordered list of names, from 1; 0 for others."""
    return F.array_position(F.lit(deliveries).cast("array<string>"), F.col(snapshot))


def _name(deliveries: list[str], number: Column) -> Column:
    return F.get(F.lit(deliveries).cast("array<string>"), number.cast("int") - 1)


def vanished_ids(rows: DataFrame, deliveries: list[str], key: str = "id") -> DataFrame:
    """Non-NULL keys present in a delivery and absent from the next: ``key, last_seen, missing_from``.

    One aggregation by key collects the deliveries that carry it; the gaps follow from that set.
    """
    present = rows.where(F.col(key).isNotNull() & F.col("snapshot").isin(deliveries))
    seen = present.groupBy(key).agg(F.collect_set(delivery_number(deliveries)).alias("_seen"))
    ends = F.filter("_seen", lambda n: (n < len(deliveries)) & ~F.array_contains("_seen", n + 1))
    gaps = seen.select(key, F.explode(ends).alias("_last"))
    return gaps.select(
        key, _name(deliveries, F.col("_last")).alias("last_seen"), _name(deliveries, F.col("_last") + 1).alias("missing_from")
    )


def status_transitions(rows: DataFrame, deliveries: list[str], key: str = "id", column: str = "status") -> DataFrame:
    """Counts of keys whose ``column`` changed between consecutive deliveries (NULL equals NULL)."""
    given = rows.where(F.col("snapshot").isin(deliveries)).select("snapshot", delivery_number(deliveries).alias("_n"), key, column)
    prev = given.select((F.col("_n") + 1).alias("_n"), key, F.col("snapshot").alias("from_snapshot"), F.col(column).alias("from_status"))
    both = prev.join(given.select("_n", key, F.col("snapshot").alias("to_snapshot"), F.col(column).alias("to_status")), [key, "_n"])
    changed = both.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_snapshot", "to_snapshot", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("charges")
    )


def replay_latest_values(rows: DataFrame, valid_snapshots: list[str], columns: list[str], key: str = "id") -> DataFrame:
    """The target obtained by upserting each valid delivery in name order, starting empty.

    Sequential upserts keep, for every key, the row of the last delivery that carried it; so the
    replay is one aggregation — the row with the greatest snapshot per key — instead of one
    publish per delivery. ``valid_snapshots`` lists the deliveries to apply.
    """
    values = [c for c in columns if c != key]
    applied = rows.where(F.col("snapshot").isin(valid_snapshots))
    latest = applied.groupBy(key).agg(F.max_by(F.struct(*values), F.col("snapshot")).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def batches_with_clean_keys(rows: DataFrame, key: str = "id") -> DataFrame:
    """``(snapshot)`` of each delivery whose keys are all non-NULL and unique."""
    counts = rows.groupBy("snapshot", key).agg(F.count(F.lit(1)).alias("_n"))
    bad = counts.groupBy("snapshot").agg(
        F.max(F.when(F.col(key).isNull() | (F.col("_n") > 1), 1).otherwise(0)).alias("_bad")
    )
    return bad.where(F.col("_bad") == 0).select("snapshot")
