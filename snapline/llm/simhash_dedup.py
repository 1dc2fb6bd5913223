"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.scratch import numbered, saved
from snapline.operators.components import connected_components

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case. Each run of ``shingle_words``
    words, repeats included, votes with its XXH64 (seed 42); a bit is set if over half the votes set
    it. A text with fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    pieces = map(joined.__getitem__, map(slice, starts[:count].tolist(), ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, count, 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
        votes += (np.ones(len(bits), np.float32) @ bits).astype(np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column | str, shingle_words: int = 4) -> Column:
    """:func:`fingerprint` of a text column."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle_words) for x in texts], pa.int64())

    return F.arrow_udf(batch, "long")(F.col(text) if isinstance(text, str) else text)


def block_masks(max_distance: int, shared: int = 3) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_distance`` agree on at least one.

    The bits are cut into ``max_distance + shared`` blocks. At most ``max_distance`` of them can
    differ, so some ``shared`` blocks are equal; there is a mask for each choice of them.
    """
    blocks = max_distance + shared
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    ones = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(ones, shared)]


def enough_shared(fingerprints: int, max_distance: int) -> int:
    """How many blocks to compare at a time, at least 3, so that about 32 of evenly spread fingerprints or fewer agree on them."""
    return next(shared for shared in count(3) if fingerprints >> BITS * shared // (max_distance + shared) <= 32 or shared >= BITS - max_distance)


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs within ``max_distance`` bits that connect all values which such pairs connect.

    Every value is looked up once against those not yet reached, so a tight group of n values gives
    n - 1 pairs and needs few comparisons.
    """
    links, left = [], np.unique(values).view(np.uint64)  # bitwise_count takes a signed number's absolute value
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= max_distance
            links += [(int(value.view(np.int64)), int(other)) for other in left[near].view(np.int64)]
            reached += list(left[near])
            left = left[~near]
    return links


def near_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """``(a, b)``: links between the distinct values of column ``fingerprint``.

    Equal fingerprints are one value here, however many texts have it. Values meet in blocks of
    equal masked bits, more of them the more values there are. Each block returns the links that connect it, never all its pairs.
    """
    shared = enough_shared(fingerprints.select("fingerprint").distinct().count(), max_distance)
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in block_masks(max_distance, shared)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    blocks = (
        fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("block"))
        .groupBy("block").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    )

    def link(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [[{"a": a, "b": b} for a, b in spanning_links(x.values.to_numpy(), max_distance)] for x in blocks],
            pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])),
        )

    return blocks.select(F.explode(F.arrow_udf(link, "array<struct<a: long, b: long>>")("members"))).select("col.*").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``max_distance`` bits, directly or
    through others; ``component_id`` is the least id of such a group. Empty and NULL texts have the
    fingerprint 0 and are linked like any other. Repeated rows stay repeated. A NULL id never is
    the least unless a group has no other.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    by_print = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_fingerprints(by_print, max_distance))
    grouped = by_print.join(groups, by_print["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the least ``doc_id``, also if ids or rows repeat.

    Rows without an id stay only where a group has no other.
    """
    rows = numbered(docs)
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number")
    groups = near_duplicates(rows.select(order.alias("order"), "row.text"), shingle_words, max_distance, id_col="order")
    first = groups.where(F.col("order") == F.col("component_id")).select("order.number")
    return rows.join(first, "number", "left_semi").select("row.*")
