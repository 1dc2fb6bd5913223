"""Patience alignment of two texts, to compare shared lines with."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first number, in which the second grows too."""
    tails, ends, before = [], [], [0] * len(pairs)
    for i, (_, value) in enumerate(pairs):
        place = bisect_left(tails, value)
        tails[place : place + 1], ends[place : place + 1] = [value], [i]
        before[i] = ends[place - 1] if place else -1
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def patience(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal elements that a patience diff of two sequences aligns, in order.

    Equal ends are aligned first. Between them, elements that occur once in both sequences are the
    fixed points; the stretches between those are aligned in the same way.
    """
    aligned, todo = [], [(0, len(first), 0, len(second))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and first[a] == second[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and first[b - 1] == second[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        if a == b or c == d:
            continue
        in_first, in_second = Counter(first[a:b]), Counter(second[c:d])
        once = {v: i for i, v in enumerate(first[a:b], a) if in_first[v] == 1 == in_second.get(v)}
        fixed = _increasing(sorted((once[v], i) for i, v in enumerate(second[c:d], c) if v in once))
        for (i, j), (k, m) in zip([(a - 1, c - 1), *fixed], [*fixed, (b, d)]):
            if fixed:
                todo.append((i + 1, k, j + 1, m))
        aligned += fixed
    return sorted(aligned)


def repeated_lines(earlier: list[int], later: list[int]) -> list[int]:
    """Places in ``later`` of aligned blocks that hold a telling line (an odd number)."""
    found, block, last = [], [], None
    for pair in [*patience(earlier, later), None]:
        if block and (pair is None or pair != (last[0] + 1, last[1] + 1)):
            if any(later[place] % 2 for place in block):
                found += block
            block = []
        if pair is not None:
            block.append(pair[1])
        last = pair
    return found
