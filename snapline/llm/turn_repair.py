"""Repairs conversations whose turns don't alternate: the cheapest edits, and what the edited turns say.

A well-formed conversation has the roles ``(system? (user assistant)+)?``, judged by their initials. A turn
may be kept (K, free), given the role user or assistant (R, costs 2) or deleted (D, costs 3); a turn
without text may be inserted (I, costs 2). A turn that breaks off costs 1 if it stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapline.llm.arrow_rows import by_rows

RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: White space that doesn't count as text, and the marks that end a sentence.
BLANKS, STOPS = " \t\n\v\f\r", ".!?"

#: Turns are aligned so many at a time; the results for all roles before them are then joined.
WINDOW = 32

_NEVER = 1 << 40
_ROLES = {"u": "user", "a": "assistant"}


def _stay_cost(turn: str, role: str) -> int:
    """Cost of leaving a turn in a place for ``role``; turns that break off are upper-case."""
    if turn.lower() == role:
        return TRUNCATED * turn.isupper()
    return _NEVER if role == "s" else RETYPE + TRUNCATED * turn.isupper()


_STAY = {(turn, role): _stay_cost(turn, role) for turn in "suaoSUAO" for role in "sua"}


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits from ``turns`` to the roles of ``target``, of equal ones the first by ASCII; None above ``limit``.

    An edit distance after Wagner and Fischer, in Ukkonen's band: cells too far from the diagonals of
    both corners need more insertions or deletions than ``limit`` pays for.
    """
    n, m = len(turns), len(target)
    gaps = (limit - TRUNCATED * sum(map(str.isupper, turns))) // 2
    cost = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    for i in range(n, -1, -1):
        row, below = cost[i], cost[i + 1]
        for j in range(min(m, i + gaps, i + m - n + gaps), max(0, i - gaps, i + m - n - gaps) - 1, -1):
            best = min(row[j], below[j] + DELETE)
            if j < m:
                if i < n:
                    best = min(best, below[j + 1] + _STAY[turns[i], target[j]])
                if target[j] != "s":
                    best = min(best, row[j + 1] + INSERT)
            row[j] = best
    if cost[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        left = cost[i][j]
        if left == cost[i + 1][j] + DELETE:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and left == cost[i][j + 1] + INSERT:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


def _targets(last: str, length: int) -> list[str]:
    """The role strings of a length that may follow a turn with role ``last``; none came before if it is empty."""
    pairs = "au" if last == "u" else "ua"
    plain = (pairs * (length // 2 + 1))[:length]
    return [plain] + (["s" + plain[:-1]] if length and not last else [])


def _first_guess(turns: str, last: str) -> int:
    """What it costs to leave every turn, with the role that its place needs."""
    cost = 0
    for turn in turns:
        last = "s" if not last and turn in "sS" else "a" if last == "u" else "u"
        cost += _STAY[turn, last]
    return cost


@lru_cache(1 << 16)
def _window_repairs(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """The cheapest repair of a few turns for each role that it may end with."""
    # Whatever follows costs at most 5 more after one ending than after another: delete a system turn, insert one turn.
    limit = _first_guess(turns, last) + DELETE + INSERT
    gaps = (limit - TRUNCATED * sum(map(str.isupper, turns))) // 2
    best: dict[str, tuple[int, str]] = {}
    for length in sorted(range(max(0, len(turns) - gaps), len(turns) + gaps + 1), key=lambda size: abs(size - len(turns))):
        for target in _targets(last, length):
            end = target[-1:] or last
            found = align(turns, target, best[end][0] if end in best else limit)
            if found:
                best[end] = min(best.get(end, found), found)
    return best


def cheapest_audit(turns: str) -> str:
    """The edits of the cheapest repair, of equal ones the first by ASCII.

    Each turn is one letter: ``x`` must go, else the role's initial (``o`` for any but s, u and a), upper-case if
    the turn breaks off. Long conversations are aligned window by window, so time and memory grow with their length.
    """
    kept = turns.replace("x", "")
    done, best = [], {"": (0, "")}
    for at in range(0, len(kept), WINDOW):
        after: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in best.items():
            for end, (more, edits) in _window_repairs(kept[at : at + WINDOW], last).items():
                found = (cost + more, audit + edits)
                after[end] = min(after.get(end, found), found)
        shared = len(commonprefix([audit for _, audit in after.values()]))
        done.append(next(iter(after.values()))[1][:shared])
        best = {end: (cost, audit[shared:]) for end, (cost, audit) in after.items()}
    edits = iter("".join(done) + min(best[end] for end in ("", "a") if end in best)[1])
    audit = []
    for turn in turns:
        edit = "D" if turn == "x" else next(edits)
        while edit == "I":
            audit.append(edit)
            edit = next(edits)
        audit.append(edit)
    return "".join(audit) + "".join(edits)


def _edited_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edited turns of each conversation; every turn comes twice, first without its text."""
    for conv_id, conversation in groupby(rows, lambda row: row[0]):
        codes, faults, seen = [], [], set()
        for with_text, turns in groupby(conversation, lambda row: row[1]):
            if not with_text:
                for _, _, _, role, digest, blank, truncated, _ in turns:
                    fault = "blank" if blank else "duplicate" if (role, digest) in seen else "truncated" if truncated else None
                    seen.add((role, digest))
                    initial = role[:1] if role and role[0] in "sua" else "o"
                    codes.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
                    faults.append(fault)
                continue
            last, found = "", iter(faults)
            for place, edit in enumerate(cheapest_audit("".join(codes))):
                turn, old_role, text = None, None, ""
                if edit != "I":
                    _, _, turn, old_role, _, _, _, text = next(turns)
                if edit in "IR":
                    role = _ROLES["a" if last == "u" else "u"]
                else:
                    role = old_role if edit == "K" else None
                last = role[0] if role else last
                yield conv_id, place, edit, None if edit == "I" else next(found), turn, old_role, role, text


def repair(conversations: DataFrame) -> DataFrame:
    """The edited turns of ``conversations`` (``conv_id, turn, role, text``; other columns are left out).

    One row for each turn, deleted ones too, and each inserted one: ``conv_id, place, edit, fault, turn, old_role,
    role, text``. ``fault`` is the first of: blank; duplicate (role and text occurred before); truncated (the text
    doesn't end with a stop). Blank and duplicate turns are always deleted; those have no ``role``. Turns go by
    ``turn``, rows without one first, equal ones by role and then in a fixed order. NULL texts are blank; a
    NULL role is like an unknown one; rows without ``conv_id`` make up one conversation.

    The rows of a conversation follow each other in one partition, in order. Its texts are read as a
    stream; in memory are one letter and one digest for each of its turns.
    """
    words = F.rtrim("text", F.lit(BLANKS))
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        (F.coalesce(words, F.lit("")) == "").alias("blank"), (~F.coalesce(F.right(words, F.lit(1)), F.lit("")).isin(*STOPS)).alias("truncated"), "text",
    )
    twice = turns.select(
        "conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"), "turn", "role", "digest", "blank", "truncated", "text"
    ).withColumn("text", F.when(F.col("with_text"), F.col("text")))
    ordered = twice.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "turn", "role", "digest")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {kind}, place long, edit string, fault string, turn long, old_role string, role string, text string")
    return ordered.mapInArrow(by_rows(_edited_turns, schema), schema)
