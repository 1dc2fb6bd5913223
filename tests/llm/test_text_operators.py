"""Passages, lines, benchmark leaks and quality against plain Python over small rows."""

from __future__ import annotations

import random
from collections import Counter

import alignment
import numpy as np

from snapline.llm import decontaminate, line_dedup, passage_dedup, quality


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(count))


def _removed(rows, length=50):
    """Removed spans by comparing every window with those of smaller ids."""
    texts = [((i is None, i or 0), i, (t or "").encode()) for i, t in rows]
    expected = []
    for key, i, data in texts:
        covered = np.zeros(len(data), bool)
        earlier = {d[p : p + length] for k, _, d in texts if k < key for p in range(len(d) - length + 1)}
        for p in range(len(data) - length + 1):
            if data[p : p + length] in earlier:
                covered[p : p + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0])))).reshape(-1, 2)
        expected.append((i, bytes(np.frombuffer(data, np.uint8)[~covered]), tuple(map(tuple, edges.tolist()))))
    return sorted(expected, key=repr)


def test_removed_passages_match_a_comparison_of_all_windows(spark):
    rng = random.Random(8)
    shared = [_words(rng, 12) for _ in range(6)] + ["a" * 120, "ab" * 60]
    rows = [(9, None), (8, ""), (7, "x" * 49), (-3, "x" * 50), (4, "x" * 51), (None, shared[0]), (None, shared[0])]
    for i in range(40):
        parts = [_words(rng, 6), rng.choice(shared)[rng.randint(0, 30) :], _words(rng, 3), rng.choice(shared), rng.choice(shared)[:55]]
        rows.append((100 + i, rng.choice(("", " ")).join(rng.sample(parts, 4))))
    rows += [(50, rows[-1][1]), (50, rows[-1][1]), (50, rows[-2][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS part", "3 AS runs")
    got = [(r["doc_id"], bytes(r["kept"]), tuple((s["start"], s["end"]) for s in r["removed"])) for r in passage_dedup.without_repeated_passages(docs).collect()]
    assert sorted(got, key=repr) == _removed(rows)
    assert passage_dedup.without_repeated_passages(docs.limit(0)).collect() == []


def test_patience_aligns_common_lines_in_order():
    assert alignment.patience([1, 2, 3, 4], [1, 2, 3, 4]) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert alignment.patience([9, 1, 2, 3, 8], [7, 7, 1, 2, 3, 6]) == [(1, 2), (2, 3), (3, 4)]
    assert alignment.patience([1, 5, 2, 6], [2, 7, 1]) in ([(0, 2)], [(2, 0)])
    assert alignment.patience([], [1]) == []


def test_lines_of_earlier_documents_go(spark):
    long = [f"line {i} has its own five words" for i in range(6)]
    rows = [
        (1, "\n".join(long[:3])), (2, "\n".join(["new", long[1], "short", long[4]])), (3, "\n".join(long[:3])),
        (4, f"short\n{long[4]}\nshort"), (5, None), (6, ""), (None, long[0]), (7, "short"), (8, f"{long[5]}\n{long[5]}"), (3, "\n".join(long[:3])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS content", "0 AS id")
    got = sorted(((r["doc_id"], r["text"], r["lines_removed"]) for r in line_dedup.without_shared_lines(docs).collect()), key=repr)
    expected = [
        (1, rows[0][1], 0), (2, f"new\nshort\n{long[4]}", 1), (3, "", 3), (3, "", 3), (4, "short", 2),
        (5, None, 0), (6, "", 0), (7, "short", 0), (8, rows[8][1], 0), (None, long[0], 0),
    ]
    assert got == sorted(expected, key=repr)
    assert line_dedup.without_shared_lines(docs.limit(0)).collect() == []


def test_lines_that_a_document_holds_twice_go(spark):
    header, body = "a header of exactly six words", "this text has a line of its own"
    rows = [(1, f"{header}\n{body}\n{header}"), (2, f"{header}\nnew\n{header}\nother\n{header}"), (3, "\n".join([header, header, body, body])), (4, f"{header}\n{header}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.without_shared_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("new\nother", 3), 3: ("", 4), 4: ("", 2)}


def test_lines_are_compared_with_every_earlier_document(spark):
    rng = random.Random(4)
    line = lambda number: f"line {number} has five words" if number % 2 else f"short {number}"
    texts = [[rng.randrange(9) for _ in range(rng.randint(1, 7))] for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(map(line, text))) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r["id"]: {place for place, repeated in enumerate(r["repeats"]) if repeated} for r in line_dedup.shared_lines(docs).collect()}
    parts = lambda text: {(a, b): tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)}
    known = set()
    for i, text in enumerate(texts):
        shared = [range(*span) for span, part in parts(text).items() if part in known and any(number % 2 for number in part)]
        assert got.get(i, set()) == set().union(*shared)
        assert all(got.get(i, set()).issuperset(alignment.repeated_lines(earlier, text)) for earlier in texts[:i])
        known.update(parts(text).values())


def test_lines_without_spaces_and_lists_of_short_lines_go(spark):
    texts = ["我们今天去公园散步然后回家", "name\tstreet\ttown\tcountry\tphone", "Home\nNews\nShop\nHelp\nLogin", "สวัสดีครับยินดีต้อนรับ"]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate((f"{text}\nnew" for text in texts), 10), (20, "News\nShop\n\n\n\nHelp")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_shared_lines(docs).collect()}
    assert got == {**dict(enumerate(texts)), 10: "new", 11: "new", 12: "new", 13: "new", 20: "News\nShop\n\n\n\nHelp"}


def test_tiles_cover_reordered_parts():
    item = list(range(1, 21))
    assert sorted(decontaminate.tiles(item, [*item[10:], 99, *item[:10]], 5)) == [(0, 11, 10), (10, 0, 10)]
    assert decontaminate.tiles(item, item[:4], 5) == []
    assert decontaminate.tiles([1] * 10, [1] * 25, 5) == [(0, 0, 10)]


def test_reordered_benchmark_items_are_found(spark):
    item = "One two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item), (4, ""), (5, "other words that no text below has at all")], "item_id long, text string")
    parts = item.lower().split()
    rows = [
        (1, f"before, {item}! after"), (2, " ".join(parts[6:] + ["x"] + parts[:6])), (3, " ".join(parts[:8])), (4, None), (5, ""),
        (6, " ".join(parts[::-1])), (7, "filler " * 50_000 + item), (8, item),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS items", "3 AS seed")
    for threshold in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        found = decontaminate.leaks(texts, benchmark, "doc_id").collect()
        assert sorted(map(tuple, found)) == [(i, 1, 1.0) for i in (1, 2, 7, 8)]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert decontaminate.leaks(texts, benchmark.limit(0), "doc_id").collect() == []
    assert decontaminate.leaks(texts.limit(0), benchmark, "doc_id").collect() == []


def test_leaks_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    words = lambda count: rng.choices("abcdefgh", k=count)
    items = [(i, words(rng.randint(3, 25))) for i in range(25)]
    texts = []
    for i in range(80):
        parts = [words(rng.randint(0, 8))] + [item[rng.randint(0, 3) :] for _, item in rng.sample(items, 2)]
        texts.append((i, sum(rng.sample(parts, 3), [])))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(row)) for i, row in rows], f"{name} long, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontaminate.leaks(table(texts, "doc_id"), table(items, "item_id"), "doc_id").collect()}
    expected = {}
    for doc, text in texts:
        for item_id, item in items:
            covered = sum(size for _, _, size in decontaminate.tiles([*map(ord, item)], [*map(ord, text)], 5)) / len(item)
            if covered >= 0.8:
                expected[doc, item_id] = covered
    assert found == expected and len(found) > 20


def _kneser_ney(texts, order):
    """Probability of an n-gram's last character by the textbook's recursion, over strings."""
    counts = {order: Counter(t[i : i + order] for t in texts for i in range(len(t) - order + 1))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    steps = {k: [0, *quality.discounts(*(max(sum(c == n for c in counts[k].values()), 1) for n in (1, 2, 3, 4)))] for k in counts}

    def chance(gram):
        if not gram:
            return 2.0**-quality.BITS
        k, lower = len(gram), chance(gram[1:])
        followers = [c for g, c in counts[k].items() if g[:-1] == gram[:-1]]
        if not followers:
            return lower
        seen = counts[k][gram]
        return (seen - steps[k][min(seen, 3)] + sum(steps[k][min(c, 3)] for c in followers) * lower) / sum(followers)

    return chance


def test_probabilities_match_the_recursion_over_strings(spark):
    rng = random.Random(4)
    trained, asked = [_words(rng, 30) for _ in range(5)], [_words(rng, 20), "日本 \U0001f600 zz", ""]
    start = "\n" * (quality.ORDER - 1)
    found, often = quality.tally(trained)
    seen = dict(zip(found.tolist(), often.tolist()))
    strings = {int(code): (start + t.lower())[i : i + quality.ORDER] for t in trained + asked for i, code in enumerate(quality.ngrams(quality.symbols(t)))}
    chance = _kneser_ney([start + t.lower() for t in trained], quality.ORDER)
    result = quality.kneser_ney(spark.createDataFrame([(g, seen.get(g, 0)) for g in strings], "gram long, seen long")).collect()
    assert len(result) == len(strings)
    assert np.allclose([r["chance"] for r in result], [chance(strings[r["gram"]]) for r in result], rtol=1e-9)


def test_tally_counts_across_slices(monkeypatch):
    rng = random.Random(6)
    texts = ["", "a", *(_words(rng, 20) for _ in range(40))]
    whole = quality.tally(texts)
    monkeypatch.setattr(quality, "SLICE", 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, quality.tally(texts)))
    assert whole[1][whole[0] < quality.HEAD].sum() == sum(map(len, texts))


def test_word_heads_are_first_letters():
    code = lambda word: quality.HEAD + sum(ord(c) << quality.BITS * (quality.ORDER - 1 - i) for i, c in enumerate(word))
    assert quality.heads(quality.symbols("An élégante, x1 (if) the")).tolist() == [code(w) for w in ("an", "élég" + "a", "x", "if", "the")]


def test_classifier_finds_held_out_toxic_texts_and_keeps_the_rest(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(("th", "er", "on", "an", "re"), k=rng.randint(1, 4))) for _ in range(400)]
    bad = ["blurgh", "snorfle", "grobnik", "vexling"]  # made-up insults for the test
    rows = [(i, " ".join(rng.choices(vocabulary, k=150) + (rng.choices(bad, k=12) if i % 8 == 0 else [])), "en") for i in range(800)]
    labels = [(i, 1, int(i % 8 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.classify(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).where("doc_id >= 400").collect()
    assert not any(r["keep"] for r in judged if r["doc_id"] % 8 == 0)
    assert sum(not r["keep"] for r in judged if r["doc_id"] % 8) <= 0.03 * len(judged)


def test_classifier_rejects_junk_and_keeps_clean_held_out_text(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices(("th", "er", "on", "an", "re"), k=rng.randint(1, 4))) for _ in range(400)]
    clean = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(5, 300)))
    rows = [(i, clean() if i % 10 else clean().upper().replace(" ", "!! "), "en" if i % 3 else None) for i in range(600)]
    rows += [(1000, None, "en"), (1001, "", None), (None, clean(), "xx"), (5, clean(), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS rate", "1 AS bits")
    labels = spark.createDataFrame([(i, int(i % 10 > 0), 0) for i in range(300)] + [(None, 1, 0), (300, None, 1)], "doc_id long, quality int, toxic int")
    judged = quality.classify(docs, labels).collect()
    assert len(judged) == len(rows)
    held_out = {r["doc_id"]: r["keep"] for r in judged if r["doc_id"] is None or r["doc_id"] >= 300}
    junk = [keep for i, keep in held_out.items() if i is not None and i < 1000 and i % 10 == 0]
    good = [keep for i, keep in held_out.items() if i is None or i >= 1000 or i % 10]
    assert sum(junk) <= 1 and sum(good) >= 0.95 * len(good)
    assert held_out[1000] and held_out[1001]
    assert all(r["keep"] for r in quality.classify(docs, labels.limit(0)).collect())
    assert quality.classify(docs.limit(0), labels).collect() == []
