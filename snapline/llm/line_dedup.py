"""Lines that a document shares with earlier ones, found by blocks of lines that both have."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.scratch import saved

#: An odd number whose powers, modulo 2 ** 64, give each place in a block its own factor, and its inverse.
FACTOR = 0x9E3779B97F4A7C1B
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which have no spaces between words.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
#: A word: up to twelve characters without a space, or up to two of a script that has none.
WORD = rf"(?:[^\s{UNSPACED}]{{1,12}}+|[{UNSPACED}]{{1,2}}+)"


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a number, modulo 2 ** 64."""
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def blocks(lines: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the shortest blocks of lines that weigh ``least``, from and up to each line.

    Any block that weighs as much is covered by those of them that lie in it. So two texts share such
    a block exactly where they share these.
    """
    total = np.concatenate(([0], np.cumsum(weights, dtype=np.int64)))
    edges = np.arange(len(total))
    ends = np.searchsorted(total, total + least)
    starts = np.searchsorted(total, total - least, "right") - 1
    spans = np.concatenate((np.stack((edges, ends), 1)[ends < len(total)], np.stack((starts, edges), 1)[starts >= 0]))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lines.astype(np.uint64) * powers(FACTOR, len(lines)), dtype=np.uint64)))
    start, end = spans.T
    return start, end, ((sums[end] - sums[start]) * powers(INVERSE, len(total))[start]).astype(np.int64)


def shared_lines(docs: DataFrame, telling_words: int = 5) -> DataFrame:
    """``(id, content, repeats)``: for documents that repeat lines of earlier ones, which lines they are.

    ``repeats`` has an element for each line of the text, true for a repeated one. ``content`` is a
    hash of the text, since ids may repeat. A block of lines, or a single one, tells documents apart
    when it has at least ``telling_words`` words; see :data:`WORD`. Every such block that any document
    with a smaller ``doc_id`` has too counts as repeated, wherever and however often either has it. Only
    the smallest id of each block is looked up, so a block in n documents makes n rows, not one a pair.
    """
    # Words beyond the number that tells don't matter, and most lines are longer than that.
    enough = F.lit(rf"^\s*+(?:{WORD}\s*+){{{telling_words}}}")
    weight = lambda line: F.when(F.rlike(line, enough), telling_words).otherwise(F.regexp_count(line, F.lit(WORD)))
    split = F.split("text", "\n")
    numbered = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"), F.transform(split, lambda line: F.xxhash64(line)).alias("lines"), F.transform(split, weight).alias("weights")
    )
    texts = saved(numbered.dropDuplicates(["id", "content"]), "lines")

    def rows(column: pa.Array) -> list[np.ndarray]:
        values, ends = column.flatten().to_numpy(zero_copy_only=False), list(accumulate(column.value_lengths().to_pylist(), initial=0))
        return [values[a:b] for a, b in zip(ends, ends[1:])]

    def hashes(lines: pa.Array, weights: pa.Array) -> pa.Array:
        return pa.array([np.unique(blocks(*row, telling_words)[2]) for row in zip(rows(lines), rows(weights))], pa.list_(pa.int64()))

    def flags(lines: pa.Array, weights: pa.Array, shared: pa.Array) -> pa.Array:
        found = []
        for numbers, weighed, known in zip(rows(lines), rows(weights), rows(shared)):
            start, end, block = blocks(numbers, weighed, telling_words)
            held = np.isin(block, known)
            change = np.bincount(start[held], minlength=len(numbers) + 1) - np.bincount(end[held], minlength=len(numbers) + 1)
            found.append(np.cumsum(change)[:-1] > 0)
        return pa.array(found, pa.list_(pa.bool_()))

    held = saved(texts.select("id", "content", F.explode(F.arrow_udf(hashes, "array<bigint>")("lines", "weights")).alias("block")), "blocks")
    first = held.groupBy("block").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    shared = held.join(first, "block").where("id > first_id").groupBy("id", "content").agg(F.collect_list("block").alias("shared"))
    return texts.join(shared, ["id", "content"]).select("id", "content", F.arrow_udf(flags, "array<boolean>")("lines", "weights", "shared").alias("repeats"))


def without_shared_lines(docs: DataFrame, telling_words: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_removed``; see :func:`shared_lines`.

    Every row stays, if need be with an empty text. NULL texts and rows without an id don't change,
    and neither do rows that repeat a whole row, id included.
    """
    repeats = shared_lines(docs, telling_words)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("hash"))
    joined = rows.join(repeats, (F.col("doc") == F.col("id")) & (F.col("hash") == F.col("content")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, place: ~F.get("repeats", place))
    text = F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.size(F.filter("repeats", lambda repeated: repeated)), F.lit(0))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, removed.alias("lines_removed"))
