"""Chat transcripts, packed sequences and archives: what is written can be read back whole."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapline.llm import chat_format, packing, warc
from snapline.llm.scratch import scratch_path

_PIECES = st.lists(st.sampled_from(["<", "|", "\\", "turn", "|>", "end", "[", "/INST]", "INST]", "</s>", "<|end|>", "\n", "é", " "]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|text|>", ""]), _PIECES), max_size=5))
def test_turns_survive_formatting(turns):
    formatted, mask = chat_format.render(turns)
    assert chat_format.parse(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in mask] == [text for role, text in turns if role == "assistant"]


def test_the_best_branch_of_each_reply_tree_is_chosen(spark):
    # Made-up replies: tree 1 forks twice, tree 2 is a long chain, 3 runs in a circle, 4 lacks a parent.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", "thanks", None), (1, 5, 3, "user", "more", 0.8)]
    rows += [(2, 100 + i, 99 + i if i else None, "user", str(i), 1.0) for i in range(70)]
    rows += [(3, 10, 11, "user", "a", 1.0), (3, 11, 10, "user", "b", 1.0), (3, 12, 11, "user", "c", 1.0)]
    rows += [(4, 20, 999, "user", "orphan", None), (None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {r["tree_id"]: [t["text"] for t in r["turns"]] for r in chat_format.best_branches(messages).collect()}
    assert got == {1: ["q", "good", "more"], 2: [str(i) for i in range(70)], 4: ["orphan"], None: [None]}
    both = chat_format.best_branches(messages.where("tree_id = 1"), per_tree=2).collect()
    assert sorted(len(r["turns"]) for r in both) == [3, 3]
    assert chat_format.format_branches(chat_format.best_branches(messages.limit(0))).collect() == []


def test_conversations_are_formatted_by_turn(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "first"), (None, 0, "user", "x"), (1, 1, "assistant", "b")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat_format.format_branches(chat_format.best_branches(chat_format.replies_from_turns(conversations))).collect()
    assert {r["tree_id"]: chat_format.parse(r["formatted"]) for r in done} == {1: [("", "first"), ("user", ""), ("assistant", "b"), ("assistant", "b")], None: [("user", "x")]}


@pytest.fixture
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_tokens_equal_those_of_the_vocabulary_file_s_own_library(tokenizer):
    from tokenizers import Tokenizer

    own, theirs = packing.load_tokenizer(tokenizer), Tokenizer.from_file(tokenizer)
    for text in ("", "It's 12 o'clock\n\n  now ", "é　ß 日本語 🙂", "a<|endoftext|>b", "x" * 3000, "\x00\xa0\xad\t"):
        assert own.encode(text, allowed_special="all") == theirs.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_encoded(tokenizer):
    from tokenizers import Tokenizer

    text = "word " + " " * 2_000_000 + "\n" * 200_000 + " end"
    assert packing.load_encoder(tokenizer)(text) == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_matches_a_plain_search():
    rng = np.random.default_rng(4)
    for count in (0, 1, 2, 300):
        sizes = rng.integers(1, 101, count)
        room, expected = [100] * count, {}
        for item in np.argsort(-sizes, kind="stable"):
            chosen = next(b for b in range(count) if room[b] >= sizes[item])
            expected[int(item)] = (chosen, 100 - room[chosen])
            room[chosen] -= sizes[item]
        bins, offsets = packing.first_fit_decreasing(sizes, 100)
        assert dict(enumerate(zip(bins.tolist(), offsets.tolist()))) == expected


def test_every_token_has_one_place(spark, tokenizer):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(("some", "words", "é"), k=rng.randint(0, 90)))) for i in range(200)]
    rows += [(200, None), (201, ""), (None, "no id"), (202, "long " * 5000), (203, "twice"), (203, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS length", "1 AS offset")
    pieces = packing.pack(docs, tokenizer, length=128, group_pieces=100)
    encoding = packing.load_tokenizer(tokenizer)
    packed = packing.sequences(pieces).collect()
    found = defaultdict(list)
    places = defaultdict(list)
    for r in pieces.collect():
        places[r["sequence_id"]].append((r["offset"], r["length"], bytes(r["ids"])))
        found[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for doc_id, text in rows:
        if doc_id != 203:
            assert sum((ids for _, ids in sorted(found[doc_id])), []) == [*encoding.encode(text or ""), 1]
    assert len(found[203]) == 2 and len(packed) == len(places)
    for r in packed:
        parts = sorted(places[r["sequence_id"]])
        assert bytes(r["ids"]) == b"".join(ids for _, _, ids in parts) and len(r["ids"]) <= 4 * 128
        assert [offset for offset, _, _ in parts] == [sum(size for _, size, _ in parts[:i]) for i in range(len(parts))]
    assert sum(len(r["ids"]) for r in packed) > 0.95 * 4 * 128 * len(packed)
    assert packing.pack(docs.limit(0), tokenizer).collect() == []


def test_pages_survive_archives_and_repeated_payloads_are_stored_once(spark):
    long = "é" * 700
    rows = [(1, "http://a/\r\nX: y", long), (2, "http://b/", long), (3, None, None), (4, "", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", long), (7, "u", "\r\n\r\n" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS digest")
    path = scratch_path(spark, "archives")
    warc.write_archives(warc.page_records(pages), path)
    got = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    (unnamed,) = [name for name in got if name.startswith("<urn:uuid:")]
    for page_id, url, html in rows:
        r, payload = got[f"<urn:page:{page_id}>" if page_id is not None else unnamed], (html or "").encode()
        revisit = page_id == 1
        assert (r["record_type"], r["refers_to"], r["payload_bytes"]) == (("revisit", "<urn:page:2>") if revisit else ("response", None)) + (len(payload),)
        assert r["payload"] == (None if revisit else payload)
        assert r["target_uri"] == (" ".join(url.split()) if url is not None else None)
    kinds = warc.read_archives(spark, path, ["record_id", "record_type"]).where(F.col("record_type") == "revisit")
    assert [r["record_id"] for r in kinds.collect()] == ["<urn:page:1>"]


def test_revisits_match_a_plain_list(spark):
    rng = random.Random(9)
    texts = ["a" * 999, "b" * 1000, "é" * 500, "c" * 5000]
    pages = [(i, rng.choice(texts)) for i in rng.sample(range(100), 40)]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("http://a/"))).collect()
    last = {text: max(i for i, t in pages if t == text) for _, text in pages}
    expected = {i: last[text] if len(text.encode()) >= 1000 and last[text] != i else None for i, text in pages}
    assert {r["record_id"]: r["refers_to"] for r in records} == {f"<urn:page:{i}>": f"<urn:page:{j}>" if j is not None else None for i, j in expected.items()}


def test_dates_are_utc_and_revisits_name_their_profile(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        pages = spark.createDataFrame([(1, "u", "x" * 1000), (2, "u", "x" * 1000), (None, "u", ""), (None, "u", "")], "page_id long, url string, html string")
        records = [r.asDict() for r in warc.page_records(pages).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    written = dt.datetime.strptime(records[0]["date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=5)
    assert len({r["record_id"] for r in records}) == 4
    profiles = [b"WARC-Profile: http" in gzip.decompress(warc.encode(r)) for r in records]
    assert profiles == [r["record_type"] == "revisit" for r in records] and sum(profiles) == 1


def test_header_filters_skip_payloads(monkeypatch):
    row = dict.fromkeys(warc.HEADERS) | {"record_type": "response", "payload": b"x" * 5_000_000, "payload_bytes": 5_000_000}
    member = warc.encode(row)
    assert gzip.decompress(member).endswith(b"x\r\n\r\n")
    assert warc.decode(member, lambda headers: headers["record_type"] == "revisit", True) is None
    assert warc.decode(member, lambda headers: True, False)["payload"] is None
    assert warc.decode(member, lambda headers: True, True)["payload"] == row["payload"]


def test_members_of_other_writers_are_found_by_inflating(tmp_path):
    records = [b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n", b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nyes\r\n\r\n"]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(gzip.compress(r) for r in records))
    with path.open("rb") as file:
        decoded = [warc.decode(m, lambda headers: True, True) for m in warc.members(file)]
    assert [(d["record_type"], d["payload"]) for d in decoded] == [("warcinfo", b"hi"), ("metadata", b"yes")]
