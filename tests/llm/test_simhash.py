"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from snapline.llm import simhash_dedup as sh


def _fingerprint(text, size=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "One", "one", "É é one", "a b\x0bC d", "tie tie tie tie tie"]
    for _ in range(40):
        base = rng.choices(words, k=400)
        for _ in range(rng.choice((1, 1, 6))):
            copy = list(base)
            copy[rng.randrange(400)] = "new"
            texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "one"), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component_id")
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in sh.near_duplicates(docs).collect()}
    prints = {i: _fingerprint(t) for i, t in rows}
    label = {i: i for i in prints if i is not None}
    for _ in label:
        before = dict(label)
        for a, b in combinations(label, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    assert {i: got[i] for i in label} == {i: (prints[i], label[i]) for i in label}
    assert got[None] == (prints[2], label[2])
    assert len(set(label.values())) < len(label)
    kept = [r["doc_id"] for r in sh.keep_first(docs).collect()]
    assert sorted(kept) == sorted(set(label.values()))
    alike = spark.createDataFrame([(1, "same"), (1, "same"), (1, "other words here"), (None, "same"), (None, "alone")], "doc_id long, text string").selectExpr("*", "1 AS number", "2 AS row")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in sh.keep_first(alike).collect()) == [(0, "alone"), (1, "other words here"), (1, "same")]


def test_close_fingerprints_agree_on_a_mask():
    rng = random.Random(1)
    masks = sh.block_masks(4)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not flips & m for m in masks)


def test_more_fingerprints_are_compared_in_longer_blocks():
    assert [sh.enough_shared(n, 4) for n in (0, 10**6, 10**9, 10**11, 10**13)] == [3, 3, 3, 4, 7]
    assert sh.enough_shared(2**63, 60) == 4


def test_spanning_links_connect_tight_groups_with_few_links():
    values = np.array([i ^ j << 63 for i in range(16) for j in (0, 1)], np.uint64).view(np.int64)
    links = sh.spanning_links(values, 2)
    assert len(links) == 31 and {x for link in links for x in link} == set(values.tolist())


def test_no_documents(spark):
    assert sh.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
