"""Groups of documents whose word n-gram sets have a high Jaccard similarity, exactly.

Each set is a point: its shingles are dealt into ``COUNTS`` groups by their hash
and counted. The summed minima of two points bound the overlap of the sets, so
an R-tree over the points drops whole branches that cannot be similar.

Points meet in buckets. Under any fixed order of all shingles, two similar sets
share one among their first few, so a set enters one bucket for each of those.
The order puts shingles that a sample shows to be common last, the commonest at
the very end, which keeps shared passages from filling buckets at any size of
the input; the result does not depend on it. Pairs
that pass the bound hang together in small cells, and inside a cell the full
sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.components import components
from classbook.llm.embedding_links import roots
from classbook.llm.hot_keys import narrow
from classbook.llm.texts import buffers, distinct, large_text, mix, shingles, slices, words

COUNTS = 256  # coordinates of a point in the tree; fewer would not tell long texts apart
FANOUT = 16
STEP_ROWS = 1 << 12
BLOCK_ROWS = 256
FREE_ROWS = 1024  # members in a block of those that their leader does not place
COLUMNS = 8192
SAMPLE_ROWS = 4000  # documents that show which shingles are common, at least
SAMPLE_SHARE = 0.04  # of all documents, so that what fills a bucket shows in the sample of any input
COMMON_ROWS = 5  # texts of the sample that a common shingle stands in, at least
COMMON_SHINGLES = 1 << 20  # the most frequent ones are sent to all tasks, 16 bytes each


def leading(sets: list[np.ndarray], common: np.ndarray, rank: np.ndarray, percent: int) -> list[np.ndarray]:
    """The shingles of each set of which every similar set has one among its own.

    ``common`` shingles, which are sorted, come after all others, by their ``rank``.
    """
    every = np.concatenate(sets)
    place = np.minimum(np.searchsorted(common, every), max(len(common) - 1, 0))
    last = common[place] == every if len(common) else np.zeros(len(every), bool)
    out, end = [], 0
    for own in sets:
        start, end = end, end + len(own)
        wanted = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
        late = last[start:end]
        first = own[~late][:wanted]
        if len(first) < wanted:
            first = np.concatenate([first, own[late][np.argsort(rank[place[start:end][late]])[: wanted - len(first)]]])
        out.append(first)
    return out


def points(sets: list[np.ndarray]) -> np.ndarray:
    """The count vector of each set."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    place = (np.concatenate(sets) % np.uint64(COUNTS)).astype(np.int64) if n else owner
    return np.bincount(owner * COUNTS + place, minlength=n * COUNTS).reshape(n, COUNTS).astype(np.int32)


def packed(point: np.ndarray) -> bytes:
    """A count vector in the narrowest numbers that hold it."""
    return point.astype("<u1" if point.max() < 1 << 8 else "<u2" if point.max() < 1 << 16 else "<u4").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // COUNTS}").astype(np.int32)


class CountTree:
    """An R-tree over count vectors, packed by size and then by count."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort((counts.argmax(axis=1), counts.sum(axis=1)))
        size = counts[self.order].sum(axis=1)
        self.levels = [(counts[self.order], size, size)]
        while len(self.levels[-1][0]) > FANOUT:
            top, least, most = self.levels[-1]
            cuts = np.arange(0, len(top), FANOUT)
            boxes = np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts)
            self.levels.append(boxes)

    def candidates(self, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """(query row, point) of all pairs whose bound on the overlap allows ``percent``."""
        total = counts.sum(axis=1)
        rows = np.repeat(np.arange(len(counts)), len(self.levels[-1][0]))
        nodes = np.tile(np.arange(len(self.levels[-1][0])), len(counts))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, least, most = self.levels[depth]
            near = 100 * np.minimum(total[rows], most[nodes]) >= percent * np.maximum(total[rows], least[nodes])
            rows, nodes = rows[near], nodes[near]
            keep = np.zeros(len(rows), bool)
            for at in range(0, len(rows), STEP_ROWS):
                r, n = rows[at : at + STEP_ROWS], nodes[at : at + STEP_ROWS]
                overlap = np.minimum(counts[r], top[n]).sum(axis=1)
                keep[at : at + STEP_ROWS] = (100 + percent) * overlap >= percent * (total[r] + least[n])
            rows, nodes = rows[keep], nodes[keep]
            if depth:
                width = len(self.levels[depth - 1][0])
                rows = np.repeat(rows, FANOUT)
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                rows, nodes = rows[nodes < width], nodes[nodes < width]
        return rows, self.order[nodes]


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(i, j), i < j, of all pairs of sorted sets with 100 * overlap >= percent * union."""
    n = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), size)
    every = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    i, j = CountTree(points(sets)).candidates(points(sets), percent) if n else (owner, owner)
    i, j = i[i < j], j[i < j]
    if not len(i):
        return i, j
    # Overlaps of the remaining documents, over the shingles that two of them share.
    rows, back = np.unique(np.concatenate([i, j]), return_inverse=True)
    a, b = back[: len(i)], back[len(i) :]
    inside = np.isin(owner, rows)
    _, code, times = np.unique(every[inside], return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    use = times[code] > 1
    column, row = shared[code[use]], np.searchsorted(rows, owner[inside][use])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    overlap = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(shared[-1]) + 1, COLUMNS):
        span = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        held = np.zeros((len(rows), COLUMNS), np.float32)
        held[row[span], column[span] - start] = 1
        overlap += held @ held.T
    common = overlap[a, b].astype(np.int64)
    linked = 100 * common >= percent * (size[i] + size[j] - common)
    return i[linked], j[linked]


def text_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, _, first = words(*buffers(texts))
    found, at = shingles(hashes, first, k)
    return [distinct(found[a:b]) for a, b in zip(at[:-1], at[1:])]


def set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def links_of(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.Table:
    """(id, root) of each linked row; rows of one component have one root."""
    i, j = i[i != j], j[i != j]
    linked = np.unique(np.concatenate([i, j]))
    return pa.table({"id": ids[linked], "root": ids[roots(i, j, len(ids))[linked]]})


def _deal(rows: DataFrame, total: int) -> DataFrame:
    """Rows of cells of at most ``BLOCK_ROWS`` rows dealt to tasks ``bundle``, of about as many rows each."""
    return rows.withColumn("bundle", F.pmod(F.xxhash64("cell"), F.lit(max(1, total // BLOCK_ROWS))))


def jaccard_groups(
    df: DataFrame, *, key: str = "doc_id", text: str = "text", k: int = 5, percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id) of every row.

    Two documents link when 100 * overlap >= ``percent`` * union of their sets
    of distinct ``k``-word shingles (A-Z count as a-z; a shorter text is one
    shingle). ``component_id`` is the smallest key reachable by links.
    Documents without words, null texts included, link with nothing, as do
    rows of null key. Rows with equal keys count as one document of several
    texts. Keys are long numbers; other columns are not returned.
    """
    source = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = text_sets(large_text(part.column("text")), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(set_hashes(sets)),
                        pa.array(set_hashes([~s for s in sets])),
                        pa.array(map(packed, points(sets)), pa.binary()),
                    ],
                    names=["id", "n", "h", "g", "point"],
                )

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.concatenate(text_sets(large_text(part.column("text")), k))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = text_sets(large_text(part.column("text")), k)
                first = leading(sets, *common.value, percent)
                own = np.repeat(set_hashes(sets), [len(f) for f in first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(first).view(np.int64)), pa.array(own)], names=["shingle", "h"]
                )

    base = source.mapInArrow(describe, "id long, n long, h long, g long, point binary").checkpoint()
    share = max(SAMPLE_SHARE, SAMPLE_ROWS / max(base.count(), SAMPLE_ROWS))
    chosen = source.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    often = chosen.mapInArrow(sample, "shingle long").groupBy("shingle").count().filter(F.col("count") >= COMMON_ROWS)
    found = often.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()["shingle"].to_numpy()
    found = found.astype(np.int64).view(np.uint64)
    order = np.argsort(found)
    common = df.sparkSession.sparkContext.broadcast((found[order], len(found) - order))

    # Equal sets are one class, which its smallest key stands for.
    named = base.filter("n > 0 and id is not null")
    classes = named.groupBy("h", "g").agg(F.min("id").alias("member"))

    filed = source.filter("id is not null").mapInArrow(file, "shingle long, h long")
    met = (
        filed.groupBy("shingle")
        .agg(F.count("h").alias("n"), F.min("h").alias("low"), F.max("h").alias("high"), F.sum(F.col("h").cast("decimal(20,0)")).alias("sum"), F.bit_xor(F.xxhash64("h")).alias("mark"))
        .filter("low != high")
        # Shingles of one passage bring the same sets together; one of them is enough.
        .groupBy("n", "low", "high", "sum", "mark")
        .agg(F.min("shingle").alias("shingle"))
        .select("shingle")
    )
    buckets = filed.join(met, "shingle").distinct().select(F.col("shingle").alias("cell"), "h").checkpoint()
    vectors = base.join(classes.select("member"), F.col("id") == F.col("member")).select("h", "member", "point")

    def bound(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("bucket", "ascending"), ("id", "ascending")])
        ids, bucket = group["id"].to_numpy(), group["bucket"].to_numpy()
        counts = np.stack([unpacked(p) for p in group["point"].to_pylist()])
        cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] + 1))
        found = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            i, j = CountTree(counts[start:end]).candidates(counts[start:end], percent)
            found.append((i + start, j + start))
        return links_of(ids, *map(np.concatenate, zip(*found)))

    # Large buckets are groups of near copies, whose sets meet in one cell anyway.
    held = buckets.join(vectors, "h").select("cell", F.col("cell").alias("bucket"), F.col("member").alias("id"), "point")
    sizes = buckets.groupBy("cell").agg(F.count("h").alias("rows"), F.min("h").alias("h"))
    large = sizes.filter(F.col("rows") > BLOCK_ROWS).join(classes, "h").select("cell", F.col("member").alias("root"))
    small = sizes.filter(F.col("rows") <= BLOCK_ROWS).select("cell")
    near = (
        _deal(held.join(small, "cell"), buckets.count())
        .groupBy("bundle")
        .applyInArrow(bound, "id long, root long")
        .union(held.join(large, "cell").select("id", "root"))
    )
    return verified_groups(source, base, classes, near, k=k, percent=percent).toDF(key, "n_shingles", "component_id")


def verified_groups(source: DataFrame, base: DataFrame, classes: DataFrame, near: DataFrame, *, k: int, percent: int) -> DataFrame:
    """(id, n, component) of every row of ``base``, by links between sets that are compared in full.

    ``source`` holds (id, text), ``base`` the size ``n`` and hashes ``h`` and ``g`` of each set, and
    ``classes`` the ``member`` that stands for all equal sets. ``near`` links (id, root) members
    that may be similar; only what hangs together in it is compared.
    """
    # The cell of a member is the smallest one that hangs together with it: its leader.
    members = components(near, "id", "root").select(F.col("id").alias("member"), F.col("component").alias("cell")).checkpoint()
    sizes = members.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"), F.ceil(F.count(F.lit(1)) / FREE_ROWS).cast("int").alias("wide"))
    members = members.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")).checkpoint()

    def compare(group: pa.Table) -> pa.Table:
        group = group.select(["id", "text"]).combine_chunks().sort_by("id")
        sets = [s for part in group.to_batches() for cut in slices(part, "text") for s in text_sets(large_text(cut.column("text")), k)]
        return links_of(group["id"].to_numpy(), *similar_pairs(sets, percent))

    def links_in(tasks: DataFrame) -> DataFrame:
        """Links among the members that meet in a task (member, a, b, c)."""
        texts = source.join(narrow(tasks.checkpoint()), F.col("id") == F.col("member")).select("a", "b", "c", "id", "text")
        return texts.groupBy("a", "b", "c").applyInArrow(compare, "id long, root long").checkpoint()

    # Small cells share a task and are compared in full. A large one is cut into blocks, and its leader joins each.
    bundle = F.pmod(F.xxhash64("cell"), F.lit(max(1, members.count() // BLOCK_ROWS)))
    at = F.when(F.col("member") == F.col("cell"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = links_in(
        members.select("member", F.when(F.col("blocks") == 1, bundle).otherwise(F.col("cell")).alias("a"), F.col("blocks").alias("b"), F.explode(at).alias("c"))
    )
    groups = components(links, "id", "root").select(F.col("id").alias("member"), "component").checkpoint()
    # Whoever hangs on the leader of a large cell is placed. The others may still be similar to any member.
    open_rows = (
        members.filter("blocks > 1")
        .join(groups, "member", "left")
        .withColumn("free", F.coalesce("component", "member") != F.col("cell"))
        .select("member", "cell", "wide", F.pmod(F.xxhash64("member"), F.col("wide")).cast("int").alias("block"), "free")
        .checkpoint()
    )
    free = open_rows.filter("free").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / FREE_ROWS).cast("int").alias("free_blocks"))
    if not free.isEmpty():
        paired = open_rows.join(free, "cell")
        own = F.pmod(F.xxhash64("member", F.lit(1)), F.col("free_blocks")).cast("int")
        every = paired.select("member", F.col("cell").alias("a"), F.col("block").alias("b"), F.explode(F.sequence(F.lit(0), F.col("free_blocks") - 1)).alias("c"))
        asking = paired.filter("free").select("member", F.col("cell").alias("a"), F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("b"), own.alias("c"))
        links = links.union(links_in(every.union(asking).distinct()))
        groups = components(links, "id", "root").select(F.col("id").alias("member"), "component")
    grouped = classes.join(groups, "member", "left").select("h", "g", F.coalesce("component", "member").alias("component"))
    return base.join(grouped, ["h", "g"], "left").select(
        "id", "n", F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component")
    )
