"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters and a stratified sample."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_by(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Per group, an HLL estimate of distinct non-NULL values (relative error about 1/sqrt(2^lg_k)).

    Sketches merge across partial aggregates, so memory is bounded per group whatever the volume.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(sketch.alias("_s"))
        .select(group, F.hll_sketch_estimate("_s").alias("estimate"))
    )


def approx_quantiles(df: DataFrame, group: str, value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Per group, values whose rank is within about n/accuracy of each quantile (GK summaries)."""
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_q")
    )


MG_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])


def _misra_gries(column: str, k: int):
    """Per-partition Misra–Gries summary with ``k`` counters, plus the partition's row count.

    Each Arrow batch is counted with pandas and folded into the summary; when more than ``k``
    counters remain, the (k+1)-th largest count is subtracted from all and non-positive ones drop.
    Every estimate undercounts by at most (rows seen)/(k+1). The NULL item is counted in the total
    only. The total is emitted under the NULL item.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch.column(column).to_pandas()
            total += len(values)
            counts = values.dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        items = list(summary.index) + [None]
        counts = list(summary.values) + [total]
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.string()), pa.array(counts, pa.int64())], names=["item", "count"]
        )

    return run


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Items holding at least ``share`` of all rows (NULL counts in the total, never as an item).

    One pass: a Misra–Gries summary per partition (at most ``k`` rows each leave the task), then a
    sum per item. The summed counters undercount by at most n/(k+1), so with k = 1000 every item
    with ``share`` n rows is reported and none below ``share``/2 n, and estimates are within 0.1% n.
    """
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInArrow(_misra_gries(column, k), MG_SCHEMA)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count")).checkpoint()  # total and items share the pass
    total = merged.where(F.col("item").isNull()).select(F.col("count")).scalar()
    items = merged.where(F.col("item").isNotNull())
    return items.where(F.col("count") >= F.lit(0.75 * share) * total).select(
        F.col("item").alias(column), F.col("count").alias("approx_count")
    )


def stratified_sample(df: DataFrame, fraction: float, seed: int, stratum: str, columns: list[str], parts: int = 1024) -> DataFrame:
    """A share of the rows of each stratum, within one row of ``fraction`` times its size.

    The rows of a stratum are put in a random order, a hash of the seed and the values of
    ``columns``, and every (1/fraction)-th one is taken from a random start, so all have the same
    chance. The order does not depend on partitioning: the same seed and rows give the same sample.
    The order is kept in ``parts`` pieces of each stratum, which are numbered on their own and
    shifted by the sizes of the pieces before them, so a large stratum is spread over many tasks.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    placed = df.withColumn("_order", order).withColumn("_part", F.shiftrightunsigned("_order", 40) % parts)
    sizes = placed.groupBy(F.col(stratum).alias("_stratum"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_stratum").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_stratum", "_of", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(stratum, "_part").orderBy("_order"))
    numbered = placed.withColumn("_number", number).join(shifts, F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_part") == F.col("_of")))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col(stratum)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    reached = lambda rows: F.floor(rows * F.lit(fraction) + start)
    place = F.col("_before") + F.col("_number")
    return numbered.where(reached(place) > reached(place - 1)).select(df.columns)
