"""Repaired conversations are the cheapest well-formed ones."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from snapline.llm import queries, turn_repair


def _plain_audit(turns: str) -> str:
    """The cheapest edits found by following every role that a repaired conversation may end with."""

    def with_insertions(best):
        for _ in range(3):
            for last, (cost, audit) in list(best.items()):
                role = "a" if last == "u" else "u"
                best[role] = min(best.get(role, (1 << 40, "")), (cost + 2, audit + "I"))
        return best

    best = with_insertions({"": (0, "")})
    for turn in turns:
        after = {}
        for last, (cost, audit) in best.items():
            role = "a" if last == "u" else "u"
            steps = [(last, 3, "D")]
            if turn != "x":
                steps.append((role, 2 + turn.isupper(), "R"))
                if turn.lower() == role or (turn.lower() == "s" and not last):
                    steps.append((turn.lower(), int(turn.isupper()), "K"))
            for end, price, edit in steps:
                after[end] = min(after.get(end, (1 << 40, "")), (cost + price, audit + edit))
        best = with_insertions(after)
    return min(best[end] for end in ("", "a") if end in best)[1]


@settings(deadline=None)
@given(st.text("suaoSUAOx", max_size=12) | st.text("uaUAxs", min_size=60, max_size=150))
def test_edits_equal_those_of_a_plain_search(turns):
    assert turn_repair.cheapest_audit(turns) == _plain_audit(turns)


def test_a_long_conversation_is_repaired_in_linear_time():
    assert turn_repair.cheapest_audit("uaxua" * 40_000) == "KKDKK" * 40_000


def test_reports_of_odd_conversations(spark):
    # Made-up turns: nulls in every column, a repeated turn, blank and very long texts.
    rows = [
        (1, 0, "user", "Why?"), (1, 1, "assistant", "So."), (1, 1, "assistant", "So."), (1, 4, "user", " \t"),
        (2, 0, "assistant", "Hi"), (2, None, "system", "Be brief."), (3, None, None, None), (None, 0, "user", "Lost."),
        (4, 0, "user", "word " * 500_000 + "!"), (4, 1, "assistant", "\n" * 1_000_000 + "End.\n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS digest", "'x' AS place", "2 AS id")
    everyone = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (9,), (None,)], "conv_id long")
    got = {r["conv_id"]: r for r in queries.repair_reports(turns, everyone).collect()}
    counts = {c: tuple(r[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for c, r in got.items()}
    assert counts == {
        1: (2, 1, 1, 0, 1, 6, "KKDD"), 2: (0, 0, 0, 1, 1, 3, "KIK"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1]["repaired_sha256"] == digest("user:Why?", "assistant:So.")
    assert got[2]["repaired_sha256"] == digest("system:Be brief.", "user:", "assistant:Hi")
    assert got[9]["repaired_sha256"] == got[3]["repaired_sha256"] == digest()
    assert queries.repair_reports(turns.limit(0), everyone.limit(0)).collect() == []


def test_repaired_turns_keep_their_order(spark):
    rows = [(c, t, "user", f"{t}.") for c in range(20) for t in range(50)]
    turns = turn_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for conv_id, places in _by_conversation(turns.collect()).items():
        assert [r["place"] for r in places] == list(range(len(places))), conv_id
        assert [r["role"] for r in places if r["role"]] == ["user", "assistant"] * (sum(r["role"] is not None for r in places) // 2)


def _by_conversation(rows):
    found = {}
    for r in rows:
        found.setdefault(r["conv_id"], []).append(r)
    return found
