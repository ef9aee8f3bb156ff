"""Suffixes sorted by comparing hashes: the common start of two suffixes is found by binary search over lengths."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


class Suffixes:
    """Suffixes of a byte text, compared over their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self.size = depth, len(text)
        self.text = np.zeros(len(text) + depth + 16, np.uint8)
        self.text[: len(text)] = text
        n = len(self.text)
        self.power = _powers(_BASE, n + 1)
        back = _powers(pow(_BASE, -1, 2**64), n + 1)
        self.back = back
        self.prefix = np.zeros(n + 1, np.uint64)
        values = self.text.astype(np.uint64) + np.uint64(1)
        np.cumsum((values * np.uint64(0xD6E8FEB86659FD93) ^ (values << np.uint64(23))) * self.power[:n], out=self.prefix[1:])
        self.eights = np.ndarray(n - 7, dtype=">u8", buffer=self.text, strides=(1,))

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether suffixes a and b have equal hashes over their first ``length`` bytes."""
        x = (self.prefix[a + length] - self.prefix[a]) * self.back[a]
        return x == (self.prefix[b + length] - self.prefix[b]) * self.back[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that suffixes a and b have in common at their start, ``depth`` at most."""
        out = np.full(len(a), self.depth, np.int64)
        open_ = np.flatnonzero(~self.same(a, b, self.depth))
        a, b = a[open_], b[open_]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.depth - 1, np.int64)
        for _ in range(int(self.depth).bit_length()):
            middle = (low + high + 1) // 2
            same = self.same(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        out[open_] = low
        return out

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b."""
        n = self.common(a, b)
        return (n < self.depth) & (self.text[a + n] < self.text[b + n])

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Order of the given suffixes. Of those with equal hashes one is compared with others, and they stay together."""
        hashes = (self.prefix[starts + self.depth] - self.prefix[starts]) * self.back[starts]
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        rank = np.empty(len(one), np.int64)
        rank[self._sort_distinct(starts[one])] = np.arange(len(one))
        return np.argsort(rank[which], kind="stable")

    def _sort_distinct(self, starts: np.ndarray) -> np.ndarray:
        """Order of suffixes. Their first 16 bytes are compared as two numbers, the rest by merging."""
        first, second = self.eights[starts].astype(np.uint64), self.eights[starts + 8].astype(np.uint64)
        order = np.lexsort((second, first))
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
        group = np.cumsum(new) - 1
        sizes = np.bincount(group)
        tied = np.flatnonzero(sizes[group] > 1)
        if len(tied):
            begin = np.flatnonzero(new)[group[tied]]
            order[tied] = order[tied][self._merge(starts[order[tied]], begin, sizes[group[tied]], tied)]
        return order

    def _merge(self, starts: np.ndarray, begin: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Merge sort inside groups of neighbours; all groups advance together, and finished ones drop out."""
        n = len(starts)
        base = np.arange(n) - (place - begin)  # where the group of each item starts
        perm, inside, width = np.arange(n), place - begin, 1
        while True:
            live = np.flatnonzero(sizes > width)
            if not len(live):
                return perm
            at, run = inside[live], inside[live] // width
            other = (run ^ 1) * width
            low = np.minimum(other, sizes[live])
            high = np.minimum(other + width, sizes[live])
            shift, left = low.copy(), run % 2 == 0
            item = starts[perm[live]]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                rival = starts[perm[base[live[open_]] + middle]]
                mine = item[open_]
                # an item of the left run goes before its equals, one of the right run after them
                a, b = np.where(left[open_], rival, mine), np.where(left[open_], mine, rival)
                less = self.before(a, b)
                after = np.where(left[open_], less, ~less)
                low[open_] = np.where(after, middle + 1, low[open_])
                high[open_] = np.where(after, high[open_], middle)
            to = base[live] + np.minimum(run, run ^ 1) * width + (at - run * width) + (low - shift)
            merged = perm.copy()
            merged[to] = perm[live]
            perm, width = merged, width * 2

    def equal_neighbours(self, starts: np.ndarray) -> np.ndarray:
        """For sorted suffixes, whether each equals the one before over ``depth`` bytes; equal hashes are verified."""
        a, b = starts[1:], starts[:-1]
        same = self.same(a, b, self.depth)
        for at in [*range(0, self.depth - 7, 8), self.depth - 8]:
            same &= self.eights[a + at] == self.eights[b + at]
        return np.concatenate([[False], same])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, 2**64))
        have += more
    return out
