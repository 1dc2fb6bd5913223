"""Benchmark items that occur in documents, also with their parts in another order."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapline.llm.scratch import saved

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MODULUS = (1 << 61) - 1


def word_numbers(text: str | None) -> np.ndarray:
    """A hash of each word: a run of letters and digits, in lower case."""
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def seeds(numbers: np.ndarray, least: int) -> np.ndarray:
    """A hash of each run of ``least`` words."""
    count = max(len(numbers) - least + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for place in range(least):
        hashes = hashes * _BASE + numbers[place : place + count]
    return hashes.view(np.int64)


def _running_hashes(numbers: list[int], starts: list[int], length: int) -> dict[int, int]:
    """Karp-Rabin hash of the ``length`` numbers from each start, updated from one start to the next where they adjoin."""
    found, value, before, top = {}, 0, None, pow(1_000_003, length - 1, _MODULUS)
    for start in starts:
        if before is not None and start == before + 1:
            value = ((value - numbers[before] * top) * 1_000_003 + numbers[start + length - 1]) % _MODULUS
        else:
            value = reduce(lambda done, n: (done * 1_000_003 + n) % _MODULUS, numbers[start : start + length], 0)
        found[start], before = value, start
    return found


def tiles(item: list[int], text: list[int], least: int, near: list[int] | None = None) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(item start, text start, length)`` of the longest common runs that don't overlap.

    Searches for runs of a length that starts at the item's and halves down to ``least``. A longer
    match than searched for is tiled first. ``near`` limits the places in the text where a run of
    ``least`` words can begin.
    """
    near = list(range(len(text) - least + 1)) if near is None else near
    free_item, free_text, done, length = [True] * len(item), [True] * len(text), [], max(len(item), least)
    while True:
        ends = lambda free, start: start + length <= len(free) and all(free[start : start + length])
        of_item = defaultdict(list)
        for start, value in _running_hashes(item, [i for i in range(len(item) - length + 1) if ends(free_item, i)], length).items():
            of_item[value].append(start)
        matches = []
        if of_item:
            for at, value in _running_hashes(text, [i for i in near if ends(free_text, i)], length).items():
                for start in of_item.get(value, ()):
                    size = 0
                    while start + size < len(item) and at + size < len(text) and item[start + size] == text[at + size] and free_item[start + size] and free_text[at + size]:
                        size += 1
                    if size >= length:
                        matches.append((-size, start, at))
        for size, start, at in sorted(matches):
            if all(free_item[start : start - size]) and all(free_text[at : at - size]):
                free_item[start : start - size] = free_text[at : at - size] = [False] * -size
                done.append((start, at, -size))
        if len(matches) > 1:
            continue  # a match that another one cut may still hold a run of this length
        if length == least:
            return done
        length = max(length // 2, least)


def coverage(item: str, text: str, least: int) -> float:
    """Share of an item's words that lie in tiles of at least ``least`` words which a text has too."""
    numbers, words = word_numbers(text), word_numbers(item)
    near = np.flatnonzero(np.isin(seeds(numbers, least), seeds(words, least)))
    if not len(near):
        return 0.0
    return sum(size for _, _, size in tiles(words.tolist(), numbers.tolist(), least, near.tolist())) / len(words)


def leaks(texts: DataFrame, benchmark: DataFrame, key: str, least: int = 5, share: float = 0.8) -> DataFrame:
    """``(key, item_id, coverage)``: the items of ``benchmark`` that each of ``texts`` contains. ``key`` must be unique.

    A text holds an item when runs of at least ``least`` words, in any order, cover ``share`` of it. Texts and items
    meet where they share such a run, a seed; pairs with enough of them are then tiled. The items' seeds are a written
    table, so Spark sends them to every task while they are few, and else deals both sides out by seed. Items
    with fewer than ``least`` words say too little to match, and NULL texts and items without an id match nothing.
    """

    def of_texts(column: pa.Array) -> pa.Array:
        found = [seeds(word_numbers(text.as_py()), least) for text in column]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))

    seed = F.explode(F.arrow_udf(of_texts, "array<long>")("text")).alias("seed")
    words = F.arrow_udf(lambda column: pa.array([len(word_numbers(text.as_py())) for text in column], pa.int64()), "long")("text").alias("words")
    given = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
    items = saved(given.select(F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").alias("item_text"), words), "items")
    of_items = saved(items.select("item", F.col("item_text").alias("text")).select("item", seed).distinct(), "item-seeds")
    shared = texts.select(key, seed).join(of_items, "seed").groupBy(key, "item").agg(F.count(F.lit(1)).alias("seeds"))
    close = shared.join(items, "item").where(F.col("seeds") * least >= share * F.col("words"))
    candidates = saved(close.groupBy(key).agg(F.collect_list(F.struct("item_id", "item_text")).alias("items")), "leak-candidates")

    def compare(column: pa.Array, against: pa.Array) -> pa.Array:
        found = []
        for text, own in zip(column, against.to_pylist()):
            covered = [(i["item_id"], coverage(i["item_text"], text.as_py(), least)) for i in own]
            found.append([{"item_id": item, "coverage": part} for item, part in covered if part >= share])
        return pa.array(found, pa.list_(pa.struct([("item_id", items_kind), ("coverage", pa.float64())])))

    items_kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    tiled = F.arrow_udf(compare, f"array<struct<item_id: {kind}, coverage: double>>")
    return texts.select(key, "text").join(candidates, key).select(key, F.explode(tiled("text", "items")).alias("leak")).select(key, "leak.*")
