"""From raw documents to packed token sequences.

Each stage takes all rows that the one before kept, as a table on storage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm import decontaminate, line_dedup, packing, quality, simhash_dedup
from snapline.llm.scratch import numbered, saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose perplexity or toxicity is too high for their language."""
    rows = numbered(docs)
    texts = rows.select("number", "row.doc_id", "row.lang", "row.text")
    judged = quality.classify(texts, spark.read.parquet(f"{sf_dir}/labels.parquet"), number="number")
    return rows.join(judged.where("NOT keep").select("number"), "number", "left_anti").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out that an earlier document has; every document stays."""
    shortened = line_dedup.without_shared_lines(docs)
    return shortened.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return simhash_dedup.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    rows = numbered(docs)
    leaks = decontaminate.leaks(rows.select("number", "row.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "number")
    return rows.join(leaks.select("number").distinct(), "number", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.sequences(packing.pack(docs, tokenizer))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` in a folder of tables."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: saved(stage[1](spark, docs, sf_dir), "stage"), STAGES, documents)
