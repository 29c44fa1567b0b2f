"""Sort suffixes of a byte array by hashes instead of by reading them.

Polynomial hashes of all prefixes give the hash of any substring in constant time. The length
of the common beginning of two suffixes is found by binary search over substring hashes, so
comparing two suffixes takes logarithmic time, and a merge sort needs no more than that. All
comparisons of one merge step are made together in numpy.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, _UNBASE)}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS[base]
    if len(known) < n:
        known = np.full(max(n, 2 * len(known)), base, np.uint64)
        known[0] = 1
        _POWERS[base] = np.cumprod(known, dtype=np.uint64)
    return _POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class HashedBytes:
    """A byte array with the hashes of its prefixes, modulo 2**64."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=self.prefix[1:])
        self.unshift = _powers(_UNBASE, len(data) + 1)

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        found = self.prefix[length:] - self.prefix[: len(self.prefix) - length]
        return found * self.unshift[: len(found)]

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.prefix[starts + lengths] - self.prefix[starts]) * self.unshift[starts]

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Length of the common beginning of the suffixes at a and b, up to ``limit``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
        for _ in range(limit.bit_length()):
            middle = (low + high + 1) >> 1
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray, limit: int, on_tie: np.ndarray) -> np.ndarray:
        """Whether the suffix at a sorts before that at b by its first ``limit`` bytes."""
        found = on_tie.copy()
        # Equal suffixes are common in repetitive text, and one comparison tells them.
        differ = np.flatnonzero(self.of(a, limit) != self.of(b, limit))
        a, b = a[differ], b[differ]
        at = np.minimum(self.common(a, b, limit), limit - 1)
        found[differ] = self.data[a + at] < self.data[b + at]
        return found


def sort_suffixes(text: HashedBytes, starts: np.ndarray, limit: int) -> np.ndarray:
    """``starts`` in the order of the ``limit`` bytes behind each; ties keep their order.

    At least ``limit`` (8 or more) bytes follow every start. The first eight bytes are sorted
    as numbers; what they leave open is merged run by run.
    """
    head = np.zeros(len(starts), np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | text.data[starts + k].astype(np.uint64)
    by_head = np.argsort(head, kind="stable")
    order, head = starts[by_head], head[by_head]
    edges = np.flatnonzero(np.concatenate(([True], head[1:] != head[:-1])))
    size = np.diff(np.append(edges, len(order)))
    begin, size = np.repeat(edges, size), np.repeat(size, size)
    width = 1
    while len(active := np.flatnonzero(size > width)):
        first, place = begin[active], active - begin[active]
        run = place // width
        other = first + (run ^ 1) * width
        low = np.minimum(other, first + size[active])
        high = np.minimum(other + width, first + size[active])
        from_right = run % 2 == 1
        other = low.copy()
        # How many suffixes of the neighbouring run come first, by binary search.
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            before = text.precedes(order[middle], order[active[open_]], limit, from_right[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = first + (run // 2) * 2 * width + place % width + (low - other)
        merged = order.copy()
        merged[target] = order[active]
        order, width = merged, 2 * width
    return order


def repeated(text: HashedBytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` (earliest first) whose ``length`` bytes also follow an earlier one.

    Equality by hash is verified on the bytes themselves. Should it fail, the bytes are
    sorted instead.
    """
    order = sort_suffixes(text, starts, length)
    same = text.of(order[1:], length) == text.of(order[:-1], length)
    windows = np.lib.stride_tricks.sliding_window_view(text.data, length)
    claimed = np.flatnonzero(same)
    for part in np.array_split(claimed, len(claimed) // 50_000 + 1):
        if not np.array_equal(windows[order[part]], windows[order[part + 1]]):
            seen: set[bytes] = set()
            known = [w in seen or seen.add(w) is not None for w in (windows[s].tobytes() for s in starts)]
            return starts[np.array(known, bool)]
    return order[1:][same]
