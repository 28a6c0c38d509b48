"""N-gram counts in a compact trie of Elias-Fano sequences.

Level ``k`` holds the n-grams of ``k`` tokens, as children of their first ``k - 1``.
A child is named relative to its context: by its place among the tokens that follow
the context without its first token, which are few. Put after the number of its parent,
these names are one rising sequence for each level, as are the pointers from parents
to children. Both are stored as Elias-Fano sequences: the low bits as they are, the high
bits in unary. Smoothed probabilities are kept in 16 bits. All levels lie in one
memory-mapped file.
"""

from __future__ import annotations

import tempfile
from typing import NamedTuple

import numpy as np

PROBABILITY_STEP = 1 / 2048  # of a decimal logarithm, so 16 bits reach down to 1e-32
TRUST = 0.5  # largest weight of a context's own counts
HALF_TRUST = 2.0  # occurrences of a context that give it half of that weight
STEP = 1 << 14  # places looked up at a time, so that intermediate results stay in the processor's cache


class RisingNumbers:
    """An Elias-Fano sequence of non-decreasing numbers."""

    def __init__(self, values: np.ndarray, file):
        last = int(values[-1]) if len(values) else 0
        # The low part takes whole bytes; the high part then costs one bit a number and one a step.
        cost = {w: 8 * w * len(values) + (last >> 8 * w) for w in (1, 2, 4)}
        width = min(cost, key=cost.get)
        self.n, self.shift = len(values), np.int64(8 * width)
        self.low = mapped(values.astype(f"<u{width}"), file)
        high = (values >> self.shift) + np.arange(len(values))
        bits = np.zeros(((last >> int(self.shift)) + len(values)) // 64 * 64 + 128, np.uint8)
        bits[high] = 1
        self.high = mapped(np.packbits(bits, bitorder="little").view("<u8"), file)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones = mapped(np.concatenate([[0], ones]).astype(np.uint32), file)
        self.zeros = mapped((np.arange(len(ones) + 1) * 64 - np.concatenate([[0], ones])).astype(np.uint32), file)

    def _select(self, rank: np.ndarray, one: bool) -> np.ndarray:
        """Where the set (or clear) bit number ``rank`` of the high part is."""
        before = self.ones if one else self.zeros
        word = np.searchsorted(before, rank.astype(np.uint32), "right") - 1
        bits = self.high[word] if one else ~self.high[word]
        rank, at = (rank - before[word]).astype(np.uint64), np.zeros(len(rank), np.uint64)
        for size in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits >> at & np.uint64((1 << size) - 1))
            beyond = rank >= here
            rank -= np.where(beyond, here, 0).astype(np.uint64)
            at += np.where(beyond, np.uint64(size), np.uint64(0))
        return word * 64 + at.astype(np.int64)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._select(places, True) - places << self.shift) | self.low[places].astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1.

        Of the numbers with its high part, it is the first whose low part is not below.
        """
        top = np.minimum(values >> self.shift, len(self.high) * 64 - self.n - 65)
        bit = np.where(top > 0, self._select(np.maximum(top - 1, 0), False) + 1, 0)
        start = bit - top
        # As many numbers have this high part as set bits follow.
        word, at = bit >> 6, (bit & 63).astype(np.uint64)
        clear = ~(self.high[word] >> at | self.high[word + 1] << np.uint64(1) << (np.uint64(63) - at))
        size = np.bitwise_count((clear & -clear) - np.uint64(1)).astype(np.int64)
        stop = start + size
        full = np.flatnonzero(size == 64)
        stop[full] = self._select(top[full], False) - top[full]
        low, end = values & (1 << int(self.shift)) - 1, stop.copy()
        open_rows = np.flatnonzero(start < end)
        while len(open_rows):
            middle = start[open_rows] + end[open_rows] >> 1
            below = self.low[middle] < low[open_rows]
            start[open_rows[below]] = middle[below] + 1
            end[open_rows[~below]] = middle[~below]
            open_rows = open_rows[start[open_rows] < end[open_rows]]
        held = self.low[np.minimum(start, self.n - 1)] if self.n else low + 1
        return np.where((start < stop) & (held == low), start, -1)


def mapped(values: np.ndarray, file) -> np.ndarray:
    """The values, read from the end of a file into which they are written."""
    if not len(values):
        return values
    at = file.seek(0, 2)
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", at, values.shape).view(np.ndarray)


class Level(NamedTuple):
    names: RisingNumbers | None
    codes: np.ndarray  # smoothed probabilities
    counts: np.ndarray
    shorter: np.ndarray  # each n-gram without its first token, one level up


def smoothed(counts: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The probability of tokens seen ``counts`` times after contexts seen ``context`` times."""
    weight = TRUST * context / (context + HALF_TRUST)
    return weight * counts / context + (1 - weight) * lower


def quantised(probability: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(probability) / PROBABILITY_STEP), 65535).astype(np.uint16)


def probability(codes: np.ndarray) -> np.ndarray:
    return 10 ** (-PROBABILITY_STEP * codes.astype(np.float64))


class Trie:
    """The probability of each token of a sequence after the longest known context.

    Built level by level: :meth:`add` takes the n-grams of the next length and how
    often each occurs. Then ``nodes[-1]`` tells the n-gram of that
    length that ends at each place, or -1, and ``scores`` the probabilities so far.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, unigram: np.ndarray, unseen: float):
        """``words`` gives each place its word number or -1; the other arrays have one entry a word."""
        self.file = tempfile.TemporaryFile()
        self.nodes = [words]
        codes = quantised(unigram)
        self.levels = [Level(None, codes, counts, np.zeros(len(counts), np.int64))]
        self.starts = self.pointers = np.zeros(1, np.int64)  # the words follow the empty context
        self.width = len(counts)
        self.scores = np.where(words >= 0, probability(codes)[words] if len(codes) else unseen, unseen)

    def names(self, at: np.ndarray, starts: np.ndarray | RisingNumbers) -> np.ndarray:
        """The names of the n-grams of the next length that end at these places.

        ``starts`` tells where the children of each shorter context begin.
        """
        parent = self.nodes[-1][at - 1]
        return parent * self.width + self.nodes[-1][at] - starts[self.levels[-1].shorter[parent]]

    def add(self, ends: np.ndarray, number: np.ndarray, first: np.ndarray, counts: np.ndarray) -> None:
        """The next level.

        N-grams of its length end at the places ``ends``: at each the one of this ``number``,
        which occurs ``counts`` times and ends at the place ``first``.
        """
        top, last = self.levels[-1], self.nodes[-1]
        known = counts > 0
        at, counts = first[known], counts[known]
        names = self.names(at, self.starts)
        order = np.argsort(names)
        at, counts = at[order], counts[order]
        parent, shorter = last[at - 1], last[at]
        codes = quantised(smoothed(counts, top.counts[parent], probability(top.codes[shorter])))
        level = Level(RisingNumbers(names[order], self.file), *(mapped(a, self.file) for a in (codes, counts.astype(np.uint32), shorter.astype(np.uint32))))

        # One place of each n-gram is looked up, neighbours in the trie together, and tells the others.
        node = np.full(len(last), -1)
        asked = np.concatenate([at, first[~known]])
        asked = asked[last[asked - 1] >= 0]
        for i in range(0, len(asked), STEP):
            part = asked[i : i + STEP]
            self.scores[part] = smoothed(0, top.counts[last[part - 1]], self.scores[part])
            part = part[last[part] >= 0]
            found = level.names.find(self.names(part, self.pointers))
            part, found = part[found >= 0], found[found >= 0]
            self.scores[part], node[part] = probability(level.codes[found]), found
        self.scores[ends], node[ends] = self.scores[first][number], node[first][number]

        self.starts = np.searchsorted(parent, np.arange(len(top.codes) + 1))
        self.pointers = RisingNumbers(self.starts, self.file)
        self.width = int(np.diff(self.starts).max(initial=1))
        self.levels.append(level)
        self.nodes.append(node)
