"""Removal of every byte that a repeated string of ``LENGTH`` bytes covers.

A full suffix array of a large corpus would hold a suffix for every byte. Here
each window of ``LENGTH`` bytes elects one anchor inside it: the start of the
``GRAM``-byte string with the smallest hash. Equal windows elect the same
anchor, so only anchors need sorting, about one for every 70 bytes.

1. Anchors whose gram occurs once cannot lie in a repeated window and drop out.
   Where all occurrences of a gram have the same surroundings, all its windows
   repeat, and nothing needs sorting either.
2. The remaining suffixes are range-partitioned by their leading bytes at
   sampled splitters, and each bucket is sorted by multikey quicksort. The common
   prefix with the sorted neighbours says which windows can have a partner;
   those are compared in full.
3. Windows whose leading bytes also begin the first or last suffix of a bucket
   may have partners in the next one and are compared across buckets by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.hot_keys import look_up
from classbook.llm.texts import buffers, byte_codes, large_text, mix, numbered, rolling, slices, span_hash

LENGTH = 200
GRAM = 64
REACH = LENGTH - GRAM + 1  # grams in a window
STRIP = 16
ROWS = 1 << 11  # contexts whose windows are compared at a time
BUCKET_BYTES = 32 << 20  # of the input for each bucket of suffixes
_SIDE = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """One entry per anchor: the windows that start in [start, stop) elect it."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    at: np.ndarray
    gram: np.ndarray
    around: np.ndarray


def anchors(data: np.ndarray, offsets: np.ndarray) -> Anchors:
    """The anchors of all windows that lie inside one text of the buffer."""
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, none, none)
    sums = rolling(data, byte_codes(False))
    begin = np.arange(len(data) - GRAM + 1)
    grams = mix(span_hash(sums, begin, begin + GRAM))
    low = grams & ~_SIDE | begin.astype(np.uint64)  # the leftmost of equal hashes wins
    width = 1
    while 2 * width <= REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(data) - LENGTH + 1], low[REACH - width :])
    elected = (low & _SIDE).astype(np.int64)

    inside = np.zeros(len(data) + 1, np.int32)
    size = np.diff(offsets)
    np.add.at(inside, offsets[:-1][size >= LENGTH], 1)
    np.add.at(inside, offsets[1:][size >= LENGTH] - LENGTH + 1, -1)
    valid = np.cumsum(inside)[: len(elected)] > 0
    marked = np.where(valid, elected, -1)
    edges = np.flatnonzero(np.diff(marked)) + 1
    start, stop = np.concatenate([[0], edges]), np.concatenate([edges, [len(marked)]])
    start, stop = start[marked[start] >= 0], stop[marked[start] >= 0]
    at = elected[start]
    around = mix(span_hash(sums, start, stop + LENGTH - 1) + (at - start).astype(np.uint64))
    text = np.searchsorted(offsets, start, "right") - 1
    return Anchors(text, start, stop, at, grams[at].view(np.int64), around.view(np.int64))


def multikey_order(words: np.ndarray) -> np.ndarray:
    """The order of the rows by their words, leading word first.

    Each pass sorts by the next word inside the groups that earlier words left
    tied, and stops when no ties are left.
    """
    order, group = np.arange(len(words)), np.zeros(len(words), np.int64)
    open_rows = np.arange(len(words))
    for k in range(words.shape[1]):
        if not len(open_rows):
            break
        key = words[order[open_rows], k]
        step = np.lexsort((key, group[open_rows]))
        order[open_rows] = order[open_rows[step]]
        key, own = key[step], group[open_rows]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])])
        group[open_rows] = open_rows[np.flatnonzero(new)][np.cumsum(new) - 1]
        tied = np.concatenate([~new[1:], [False]]) | ~new
        open_rows = open_rows[tied]
    return order


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Leading equal bytes of the rows of two byte matrices."""
    same = a == b
    return np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))


def compare_bucket(held: pa.Table) -> dict[str, np.ndarray | pa.Array]:
    """Which windows of a bucket repeat.

    Rows with ``last`` >= 0 say that windows ``first``..``last`` of a context
    repeat. The others hold windows that may have partners in other buckets:
    their hashes, places and how often each stands in this bucket.
    """
    data, offsets = buffers(held["around_text"].cast(pa.large_binary()).combine_chunks())
    lead, times = held["lead"].to_numpy().astype(np.int64), held["times"].to_numpy()
    begin, size = offsets[:-1] + lead, np.diff(offsets)
    suffix = np.zeros((len(lead), LENGTH), np.uint8)
    for i in range(LENGTH):
        inside = begin + i < offsets[1:]
        suffix[inside, i] = data[begin[inside] + i]
    order = multikey_order(suffix.view(">u8"))
    suffix = suffix[order]
    near = np.concatenate([common_prefix(suffix[i + 1 : i + 1 + ROWS], suffix[i : i + ROWS][: len(suffix) - i - 1]) for i in range(0, len(suffix), ROWS)])
    best, edge = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    best[order] = np.maximum(np.concatenate([[0], near]), np.concatenate([near, [0]]))
    best[times > 1] = LENGTH
    edge[order] = np.maximum(
        np.minimum.accumulate(np.concatenate([[LENGTH], near])),
        np.minimum.accumulate(np.concatenate([[LENGTH], near[::-1]]))[::-1],
    )

    def windows(a: int, b: int) -> tuple[np.ndarray, ...]:
        """(context, place, hash, hash of the strip's common string) of the windows of some contexts that need a look."""
        n_windows = size[a:b] - LENGTH + 1
        row = np.repeat(np.arange(a, b), n_windows)
        window = np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        right = LENGTH - (lead[row] - window)  # bytes of the window from the anchor on
        wanted = np.maximum(best, edge)[row] >= right
        row, window, right = row[wanted], window[wanted], right[wanted]
        at = offsets[row] - offsets[a] + window
        sums = rolling(data[offsets[a] : offsets[b]], byte_codes(False))
        core = at + (LENGTH - right) % STRIP
        outer = edge[row] >= right
        cores = np.zeros(len(row), np.uint64)
        cores[outer] = mix(span_hash(sums, core[outer], core[outer] + LENGTH - STRIP + 1))
        return row, window.astype(np.int32), mix(span_hash(sums, at, at + LENGTH)), cores, outer

    row, window, marks, cores, outer = (
        np.concatenate(c) for c in zip(*[windows(a, min(a + ROWS, len(size))) for a in range(0, len(size), ROWS)])
    )
    _, one, code = numbered(marks)
    count = np.bincount(code, times[row]).astype(np.int64) if len(code) else np.zeros(0, np.int64)

    repeated = np.flatnonzero(count[code] > 1)
    r, w = row[repeated], window[repeated]
    new = np.ones(len(r), bool)
    new[1:] = (r[1:] != r[:-1]) | (w[1:] != w[:-1] + 1)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(r))[: len(firsts)] - 1
    # Windows to look up elsewhere go out in strips of neighbours, by the string that all
    # windows of a strip hold: only if that repeats can one of them.
    asked = np.sort(one[outer[one]])
    left = lead[row[asked]] - window[asked]
    strip = np.flatnonzero(np.diff(row[asked] * LENGTH + left // STRIP, prepend=-1))
    cores = cores[asked[strip]]
    owner = np.concatenate([r[firsts], row[asked[strip]]]).astype(np.int64)
    ends = np.append(strip, len(asked))

    def listed(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(len(firsts), np.int64), ends]), pa.int32()), pa.array(values))

    return {
        "gram": held["gram"].to_numpy()[owner],
        "around": held["around"].to_numpy()[owner],
        "first": np.concatenate([w[firsts], np.zeros(len(strip), np.int64)]).astype(np.int32),
        "last": np.concatenate([w[lasts], np.full(len(strip), -1)]).astype(np.int32),
        "core": np.concatenate([np.zeros(len(firsts), np.uint64), cores]).view(np.int64),
        "marks": listed(marks[asked].view(np.int64)),
        "places": listed(window[asked].astype(np.int32)),
        "times": listed(count[code[asked]]),
    }


def remaining(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """(the bytes outside all spans, number of maximal removed runs)."""
    kept, runs, end = [], 0, 0
    for i, (a, b) in enumerate(sorted(spans)):
        if a > end or not i:
            kept.append(text[end:a])
            runs += 1
        end = max(end, b)
    kept.append(text[end:])
    return b"".join(kept), runs


def remove_repeated_strings(
    df: DataFrame, *, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256, kept) and the ``carry`` columns of every row.

    Texts are UTF-8 bytes (null: empty); strings never reach over two texts.
    A byte goes if any ``LENGTH``-byte string over it also starts anywhere else
    in the input. ``n_spans`` counts the maximal removed runs and ``kept`` holds
    the remaining text without the characters that a cut split. Repeated rows
    are texts of their own and lose what they share.
    """
    kind = df.schema[key].dataType.simpleString()
    extra = {f"c{i}": df.schema[c].dataType.simpleString() for i, c in enumerate(carry)}
    source = df.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        *[F.col(c).alias(n) for c, n in zip(carry, extra)],
    ).withColumn("row", F.xxhash64("key", "text"))

    n_buckets = 1 + (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = anchors(*buffers(large_text(part.column("text"))))
                rows = part.column("row").to_numpy()[found.text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array(found.gram), pa.array(found.around)], names=["row", "gram", "around"]
                )

    elected = source.filter(F.octet_length("text") >= LENGTH).select("row", "text").mapInArrow(
        elect, "row long, gram long, around long"
    )
    repeated = (
        elected.groupBy("gram")
        .agg(F.count("gram").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
        .filter("n > 1")
        .select("gram", "n", (F.col("low") != F.col("high")).alias("mixed"))
    )
    own = (
        look_up(elected.select("row", "gram"), repeated, "gram", count="n")
        .groupBy("row")
        .agg(F.collect_set(F.when(F.col("mixed"), F.col("gram"))).alias("mixed"), F.collect_set(F.when(~F.col("mixed"), F.col("gram"))).alias("same"))
        .checkpoint()
    )

    def surroundings(with_text: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    data, offsets = buffers(large_text(part.column("text")))
                    found, rows = anchors(data, offsets), part.column("row").to_numpy()
                    marks = [part.column(c).flatten().to_numpy() for c in ("mixed", "same")]
                    mixed = np.isin(found.gram, marks[0])
                    # Grams of another text of the slice repeat as well, so no text's own list is needed.
                    same = np.isin(found.gram, marks[1])
                    if with_text:
                        use = np.flatnonzero(mixed)
                        texts = [data[a : b + LENGTH - 1].tobytes() for a, b in zip(found.start[use], found.stop[use])]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(found.gram[use]),
                                pa.array(found.around[use]),
                                pa.array((found.at - found.start)[use].astype(np.int32)),
                                pa.array(texts, pa.binary()),
                            ],
                            names=["gram", "around", "lead", "around_text"],
                        )
                    else:
                        use = np.flatnonzero(mixed | same)
                        base = offsets[found.text[use]]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(rows[found.text[use]]),
                                pa.array(found.gram[use]),
                                pa.array(found.around[use]),
                                pa.array((found.start[use] - base).astype(np.int32)),
                                pa.array(np.where(same[use], found.stop[use] - found.start[use], 0).astype(np.int32)),
                            ],
                            names=["row", "gram", "around", "start", "windows"],
                        )

        return run

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            yield pa.RecordBatch.from_pydict(compare_bucket(pa.Table.from_batches(held)))

    marked = source.join(own, "row")
    contexts = (
        marked.select("row", "text", "mixed", "same")
        .mapInArrow(surroundings(True), "gram long, around long, lead int, around_text binary")
        .groupBy("gram", "around")
        .agg(F.count("gram").alias("times"), F.first("lead").alias("lead"), F.first("around_text").alias("around_text"))
    )
    suffix = F.expr(f"substring(around_text, lead + 1, {LENGTH})")
    found = (
        contexts.repartitionByRange(n_buckets, suffix, F.col("around"))
        .mapInArrow(sort_bucket, "gram long, around long, first int, last int, core long, marks array<long>, places array<int>, times array<long>")
        .checkpoint()
    )
    strips = found.filter("last < 0")
    shared = strips.groupBy("core").count().filter("count > 1").select("core")
    asked = (
        strips.join(shared, "core")
        .select("gram", "around", F.explode(F.arrays_zip("marks", "places", "times")).alias("w"))
        .select("gram", "around", F.col("w.marks").alias("mark"), F.col("w.places").alias("first"), F.col("w.times").alias("times"))
    )
    across = (
        asked.groupBy("mark")
        .agg(F.sum("times").alias("n"))
        .filter("n > 1")
        .join(asked.filter("times = 1"), "mark")
        .select("gram", "around", "first", F.col("first").alias("last"))
    )
    windows = found.filter("last >= 0").select("gram", "around", "first", "last").union(across)
    # With all columns of the source, so that the last join below reads the same shuffled texts.
    places = marked.mapInArrow(surroundings(False), "row long, gram long, around long, start int, windows int")
    spans = (
        places.filter("windows > 0")
        .select("row", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
        .union(
            places.filter("windows = 0")
            .join(windows, ["gram", "around"])
            .select("row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("end"))
        )
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t.encode() for t in part.column("text").to_pylist()]
                spans = [[(s["start"], s["end"]) for s in own or []] for own in part.column("spans").to_pylist()]
                left = [remaining(t, s) for t, s in zip(texts, spans)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array([len(t) - len(k) for t, (k, _) in zip(texts, left)], pa.int64()),
                        pa.array([n for _, n in left], pa.int64()),
                        pa.array([hashlib.sha256(k).hexdigest() for k, _ in left], pa.string()),
                        pa.array([k.decode(errors="ignore") for k, _ in left], pa.string()),
                        *[part.column(c) for c in extra],
                    ],
                    names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", *extra],
                )

    schema = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    schema += "".join(f", {c} {t}" for c, t in extra.items())
    cleaned = source.join(spans, "row", "left").select("key", "text", "spans", *extra)
    return cleaned.mapInArrow(remove, schema).toDF(
        key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", *carry
    )
