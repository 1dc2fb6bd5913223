"""Exact duplicates by a streaming state of content digests, confirmed on the full content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.scratch import saved, scratch_path, settings

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Keyed state on the executors' disks with a bound on its memory; the checkpoint folder keeps it safe.
DISK_STATE = {
    "spark__sql__streaming__stateStore__providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark__sql__streaming__stateStore__rocksdb__boundedMemoryUsage": "true",
    "spark__sql__streaming__stateStore__rocksdb__maxMemoryUsageMB": "400",
    "spark__sql__streaming__stateStore__rocksdb__allowFAllocate": "false",  # else each partition reserves several MB
    "spark__sql__streaming__stateStore__rocksdb__changelogCheckpointing__enabled": "true",
}


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; NULL counts as empty."""
    content = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        content = F.replace(content, F.lit(character), F.lit(""))
    return content


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def follow_groups(spark: SparkSession, entries_path: str, state_path: str) -> DataFrame:
    """Group sizes and the entry that stays per digest, from the entries that a folder receives.

    The folder is read as a stream into one aggregate per digest, whose state never expires: calling
    this again with the same ``state_path`` after more entries arrived reads only those. The state
    holds digest, count, and the identifier and locator of the best entry so far, no content.
    """
    entries = spark.readStream.schema(spark.read.parquet(entries_path).schema).parquet(entries_path)
    best = F.min(F.struct((-F.col("chars")).alias("rank"), F.col("id").isNull().alias("unnamed"), "id", "entry", "locator"))
    groups = entries.groupBy("digest").agg(F.count(F.lit(1)).alias("size"), best.alias("best"))
    changes = f"{state_path}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    with settings(spark, **DISK_STATE):
        query = (
            groups.writeStream.outputMode("update").option("checkpointLocation", f"{state_path}/state")
            .trigger(availableNow=True).foreachBatch(write).start()
        )
        query.awaitTermination()
    grown = spark.read.parquet(changes)  # a digest appears in each batch that met it; its size only grows
    return grown.groupBy("digest").agg(F.max("size").alias("size"), F.max_by("best", "size").alias("best"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    locator: Column | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """``(id, keep_id, keep_locator, group_size, kept, digest)`` for each row of ``docs``.

    Texts are equal when they are the same without ASCII white space. Of equal texts the one with
    the most characters before that stays, then the one with the least id; rows without an id come
    last. NULL and empty texts are equal. Of repeated rows one stays. ``locator`` says where a row's
    content lies, such as its file.

    A digest only proposes equality. Wherever a digest repeats, the contents themselves are compared,
    and a digest that several contents share is split by content.
    """
    spark, text = docs.sparkSession, F.col(text_col)
    entries_path = scratch_path(spark, "digests")
    docs.select(
        F.monotonically_increasing_id().alias("entry"),
        F.col(id_col).alias("id"),
        F.length(F.coalesce(text, F.lit(""))).alias("chars"),
        digest(without_white_space(text)).alias("digest"),
        (F.lit(None).cast("string") if locator is None else locator).alias("locator"),
    ).write.parquet(entries_path)
    entries = spark.read.parquet(entries_path)
    groups = saved(follow_groups(spark, entries_path, scratch_path(spark, "digest-state")), "digest-groups")

    repeated = entries.join(groups.where("size > 1").select("digest"), "digest", "left_semi")
    wanted = repeated.select(F.col("id").alias("wanted_id"), F.col("digest").alias("wanted")).distinct()
    contents = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .join(wanted, F.col("id").eqNullSafe(F.col("wanted_id")))
        .select("id", "wanted", without_white_space(F.col("text")).alias("content"))
        .select("id", "content", digest(F.col("content")).alias("digest"), "wanted").where("digest = wanted")
    )
    shared = saved(
        contents.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low != high").select("digest"),
        "shared-digests",
    )
    rows = entries.join(groups, "digest")
    if not shared.isEmpty():
        rows = rows.join(shared, "digest", "left_anti").unionByName(_by_content(repeated, contents, shared))
    return rows.select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("best.locator").alias("keep_locator"),
        F.col("size").alias("group_size"),
        (F.col("entry") == F.col("best.entry")).alias("kept"),
        "digest",
    )


def _by_content(entries: DataFrame, contents: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of digests that stand for several contents, grouped by the contents themselves."""
    texts = contents.join(shared, "digest", "left_semi").select(
        F.col("id").alias("text_id"), F.col("digest").alias("text_digest"), "content"
    ).distinct()
    same_row = (F.col("digest") == F.col("text_digest")) & F.col("id").eqNullSafe(F.col("text_id"))
    rows = entries.join(texts, same_row).drop("text_digest", "text_id")
    best = F.min(F.struct((-F.col("chars")).alias("rank"), F.col("id").isNull().alias("unnamed"), "id", "entry", "locator"))
    groups = rows.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("size"), best.alias("best"))
    return rows.join(groups, ["digest", "content"]).drop("content")
