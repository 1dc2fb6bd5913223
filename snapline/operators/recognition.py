"""Revenue recognition: billed amounts earned day by day over their service period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable() -> Column:
    return F.col("amount").isNotNull() & F.col("period_start").isNotNull()


def without_schedule(line_items: DataFrame) -> DataFrame:
    """The items that no schedule can hold, as they lack an amount or a start."""
    return line_items.where(~_usable())


def recognition_schedule(line_items: DataFrame) -> DataFrame:
    """``(month, currency, recognized_amount, deferred_amount)`` of line items with amount and ``period_start``.

    The service days run from the start's date up to that of ``period_end``, which isn't included; without a later end
    there is one. After k of n days an item has earned amount x k / n, rounded toward zero, so the months' shares add
    up to the amount. What is left at a month's end is deferred; an item counts in the months of its service days.
    """
    first = F.to_date("period_start")
    days = F.greatest(F.coalesce(F.date_diff(F.to_date("period_end"), first), F.lit(1)), F.lit(1))
    items = line_items.where(_usable()).select("currency", F.col("amount").cast("decimal(19,0)").alias("amount"), first.alias("first"), days.alias("days"))
    months = F.sequence(F.trunc("first", "month"), F.trunc(F.date_add("first", F.col("days") - 1), "month"), F.expr("INTERVAL 1 MONTH"))
    monthly = items.select("*", F.explode(months).alias("month"))
    monthly = monthly.withColumns({
        "before": F.greatest(F.date_diff("month", "first"), F.lit(0)),
        "after": F.least(F.date_diff(F.add_months("month", 1), "first"), F.col("days")),
    })
    earned = lambda k: F.expr(f"(amount * CAST({k} AS DECIMAL(10,0))) DIV CAST(days AS DECIMAL(10,0))")
    return monthly.groupBy("month", "currency").agg(
        F.sum(earned("after") - earned("before")).cast("bigint").alias("recognized_amount"),
        F.sum(F.col("amount") - earned("after")).cast("bigint").alias("deferred_amount"),
    )
