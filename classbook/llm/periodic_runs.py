"""Stretches of a text in which the same few words repeat over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, with the smallest such period, at least ``REPEATS`` periods long and
at least ``SHORTEST`` words, that no neighbouring word extends.

Every run holds a block of ``2**k`` words, the power of two next above its period,
whose next occurrence lies one period further on. So:

1. All suffixes of a slice of texts are sorted by prefix doubling, which also
   says at each level which blocks of ``2**k`` words are equal.
2. Blocks at fixed steps ask for their next occurrence: a range-successor query
   to a wavelet tree over the suffix array. A distance of at most one block is a
   candidate period.
3. Equal blocks on both sides of a candidate say how far its period reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.texts import buffers, large_text, slices, word_spans

REPEATS = 4
SHORTEST = 6
SLICE = 1 << 18  # bytes of text sorted together; longer texts are sorted alone


def step(level: int) -> int:
    """How far apart blocks of ``2**level`` words may start so that none of their runs is missed."""
    shortest_period = 1 if level == 0 else 2 ** (level - 1) + 1
    return max(SHORTEST, REPEATS * shortest_period) - 2**level - shortest_period + 1


class Suffixes:
    """The sorted suffixes of a number sequence, and its equal blocks at every level.

    ``levels[k][i] == levels[k][j]`` where the ``2**k`` numbers from ``i`` and ``j`` are
    equal. ``asked`` holds (level, block start, first, last) of each repeated block at
    the steps of its level; ``order[first:last]`` are the places where it stands.
    """

    def __init__(self, ids: np.ndarray):
        n = len(ids)
        self.order = np.argsort(ids, kind="stable")
        rank, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
        slots, key = np.arange(n), ids[self.order]
        self.levels, self.asked = [], []
        while len(slots):
            own = self.order[slots]
            new = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
            size = np.diff(new, append=len(slots))
            rank[own] = np.repeat(slots[new], size)
            last[slots[new]] = slots[new] + size
            level = len(self.levels)
            self.levels.append(rank.astype(np.int32))
            blocks = np.arange(0, n, step(level))
            blocks = blocks[last[rank[blocks]] - rank[blocks] > 1]
            self.asked.append((np.full(len(blocks), level), blocks, rank[blocks], last[rank[blocks]]))
            # Only suffixes that are still tied are sorted further, by the block that follows.
            slots = slots[np.repeat(size > 1, size)]
            own = self.order[slots]
            follows = np.where(own + 2**level < n, rank[np.minimum(own + 2**level, n - 1)] + 1, 0)
            key = rank[own] * (n + 1) + follows
            sort = np.argsort(key, kind="stable")
            self.order[slots], key = own[sort], key[sort]

    def reach(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers before and from the places ``a`` and ``b`` on are equal."""
        before, after = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            classes, size = self.levels[level], 2**level
            i, j = a + after, b + after
            fits = np.flatnonzero(np.maximum(i, j) < len(classes))
            after[fits[classes[i[fits]] == classes[j[fits]]]] += size
            i, j = a - before - size, b - before - size
            fits = np.flatnonzero(np.minimum(i, j) >= 0)
            before[fits[classes[i[fits]] == classes[j[fits]]]] += size
        return before, after


class WaveletTree:
    """A sequence of numbers that finds the next larger number of any of its ranges."""

    def __init__(self, values: np.ndarray):
        self.zeros = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=before[1:])
            self.zeros.append((bit, before))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest number above ``value`` in each range, or -1."""
        a, b, rank = first, last, np.zeros(len(first), np.int64)
        for bit, zeros in self.zeros:  # how many numbers of the range are not above the value
            low_a, low_b = zeros[a], zeros[b]
            up = (value + 1 >> bit & 1).astype(bool)
            rank += np.where(up, low_b - low_a, 0)
            a, b = np.where(up, a - low_a + zeros[-1], low_a), np.where(up, b - low_b + zeros[-1], low_b)
        found = np.flatnonzero(rank < last - first)
        a, b, rank, out = first[found], last[found], rank[found], np.zeros(len(found), np.int64)
        for bit, zeros in self.zeros:
            low_a, low_b = zeros[a], zeros[b]
            up = rank >= low_b - low_a
            rank -= np.where(up, low_b - low_a, 0)
            out |= up.astype(np.int64) << bit
            a, b = np.where(up, a - low_a + zeros[-1], low_a), np.where(up, b - low_b + zeros[-1], low_b)
        result = np.full(len(first), -1)
        result[found] = out
        return result


def find_runs(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start and period.

    Equal words have equal ``ids``; text ``i`` has the words ``first[i]`` to ``first[i + 1]``,
    and no run reaches over two texts.
    """
    if not len(ids):
        return (np.zeros(0, np.int64),) * 3
    suffixes = Suffixes(ids)
    level, block, low, high = (np.concatenate(c) for c in zip(*suffixes.asked))
    following = WaveletTree(suffixes.order).successor(low, high, block)
    period, size = following - block, 2**level
    text = np.searchsorted(first, block, "right") - 1
    use = np.flatnonzero((following >= 0) & (period <= size) & (2 * period > size) & (following + size <= first[text + 1]))
    block, period, text = block[use], period[use], text[use]
    before, after = suffixes.reach(block, block + period)
    start = np.maximum(block - before, first[text])
    end = np.minimum(block + period + after, first[text + 1])
    long = end - start >= np.maximum(SHORTEST, REPEATS * period)
    found = np.unique(np.stack([start[long], period[long], end[long]], axis=1), axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a number for each word, number of words before each text); equal words have equal numbers."""
    starts, ends = word_spans(data, offsets)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    letters = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(letters)])
    return held.dictionary_encode().indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)


def collapse_runs(df: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed) of every row.

    ``runs`` lists (start, length, period) of each run in words from 0, by start
    and period. ``collapsed`` is the text with the words joined by one space and,
    of each run, only the first period. Words are separated by ASCII white
    space and must be identical, also in case. Null and empty texts have no runs
    and collapse to the empty text. Repeated rows stay; other columns are not
    returned.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                texts = large_text(part.column("text"))
                ids, first = word_ids(*buffers(texts))
                start, end, period = find_runs(ids, first)
                at = np.searchsorted(start, first)
                owner = np.repeat(first[:-1], np.diff(at))
                listed = pa.StructArray.from_arrays(
                    [pa.array(start - owner), pa.array(end - start), pa.array(period)], names=["start", "length", "period"]
                )
                edges = np.zeros(len(ids) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, end, -1)
                keep = np.cumsum(edges[:-1]) == 0
                left = []
                for i, whole in enumerate(texts.cast(pa.large_binary()).to_pylist()):
                    own = whole.split()
                    if at[i] < at[i + 1]:
                        own = [own[w] for w in np.flatnonzero(keep[first[i] : first[i + 1]])]
                    left.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), listed), pa.array(left, pa.binary()).cast(pa.string())],
                    names=["key", "runs", "collapsed"],
                )

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(run, schema).toDF(key, "runs", "collapsed")


def summarize_runs(found: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """(key, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) of every row.

    The run told is the one of most repetitions, of equal ones the first, then the
    one of smallest period; without runs it is null.
    """
    best = F.expr(
        """array_sort(runs, (a, b) -> CASE
            WHEN a.length * b.period > b.length * a.period THEN -1
            WHEN a.length * b.period < b.length * a.period THEN 1
            WHEN a.start != b.start THEN IF(a.start < b.start, -1, 1)
            ELSE CAST(sign(a.period - b.period) AS INT) END)"""
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.get(best, F.lit(0))).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
