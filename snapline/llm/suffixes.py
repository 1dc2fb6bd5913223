"""Numbers for the suffixes of texts, computed on many texts at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_LOW = np.uint64(0xFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[0]
    return (values ^ (values >> np.uint64(29))) * _ODD[1]


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and powers of an odd base and of its inverse modulo 2 ** 64."""
    base = int(_ODD[2])
    factors = np.ones((2, count + 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
    return mix(np.arange(1, 257, dtype=np.uint64)), *np.multiply.accumulate(factors, axis=1)


class Hashes:
    """Hash of any part of a byte sequence."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _powers(1 << max(len(data), 1).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Regions:
    """Runs of suffixes that share an anchor: where the first begins, how many they are, and two hashes."""

    start: np.ndarray
    anchor: np.ndarray
    count: np.ndarray
    digit: np.ndarray
    whole: np.ndarray


def regions(data: np.ndarray, text_ends: np.ndarray, length: int, digit: int) -> Regions:
    """Groups the suffixes of joined texts, seen through their first ``length`` bytes.

    The anchor of a suffix is the place of the least hash of ``digit`` bytes among those that lie in
    its first ``length`` bytes. Equal suffixes have equal anchors at the same distance, and most
    neighbours share one, so there are far fewer anchors than suffixes. ``digit`` (8 to 16) bytes at
    the anchor give the hash ``digit``; all bytes that the suffixes of the region reach, together with
    the anchor's place, give ``whole``. Suffixes shorter than ``length`` are left out.
    """
    size, width = len(data), length - digit + 1
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    eight = np.ndarray((size + 8,), "<u8", padded, strides=(1,))
    grams = mix(eight[:size] * _ODD[2] ^ mix(eight[digit - 8 : digit - 8 + size]))
    least = grams & ~_LOW | np.arange(size, dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    starts = np.concatenate(([0], text_ends[:-1]))
    begins = np.zeros(size + 1, np.int32)
    full = text_ends - starts >= length
    begins[starts[full]] += 1
    begins[text_ends[full] - length + 1] -= 1
    suffixes = np.flatnonzero(np.cumsum(begins[:size]))
    if not len(suffixes):
        none = np.zeros(0, np.int64)
        return Regions(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    anchors = (least[suffixes] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    start, anchor = suffixes[first], anchors[first]
    count = np.diff(np.append(first, len(suffixes)))
    whole = Hashes(data).of(start, start + count + length - 1)
    return Regions(start, anchor, count, grams[anchor], mix(whole ^ (anchor - start).astype(np.uint64) * _ODD[0]))
