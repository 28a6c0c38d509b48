"""Log-probabilities of texts under an n-gram model of the same corpus.

Texts are dealt into groups of bounded size. A group sends each distinct n-gram of its
texts once, as a 64-bit hash with its count; ranges of hashes are summed up over all
groups; and each group gets the totals of its own n-grams back. So every count covers the
whole corpus, while no task holds more of the model than its texts can ask for. From
these totals a group builds a compact trie (:mod:`classbook.llm.ngram_trie`) and scores
its texts with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.llm.ngram_trie import Trie
from classbook.llm.texts import buffers, distinct, large_text, mix, numbered, slices, words

ORDER = 3
GROUP_BYTES = 8 << 20
GROUPS_A_RANGE = 4  # a range of hashes is added up from about as much text as so many groups hold
SPREAD_BITS = 17  # of the hashes beyond those that number all bytes: one n-gram in 250,000 shares its count
START, END = np.uint64(0x517CC1B727220A95), np.uint64(0x2545F4914F6CDD1D)


def packed(values: np.ndarray) -> bytes:
    """Numbers as eight planes of bytes, of which the upper ones are mostly zero, compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each token, its place in its text) of all texts, each between a start and an end."""
    hashes, sizes = [], []
    for batch in texts.select(["text"]).to_batches():
        for part in slices(batch, "text"):
            found, _, first = words(*buffers(large_text(part.column("text"))))
            edges = np.stack([first[:-1], first[1:]], axis=1).ravel()
            hashes.append(np.insert(found, edges, np.tile([START, END], len(part))))
            sizes.append(np.diff(first) + 2)
    size = np.concatenate(sizes)
    return np.concatenate(hashes), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


def levels(hashes: np.ndarray, place: np.ndarray, order: int, spare: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(n-gram that ends at each place as a hash, whether there is one) for each length up to ``order``.

    Hashes of two and more tokens leave out the last ``spare`` bits.
    """
    grams = hashes
    for level in range(order):
        if level:
            grams = mix(np.concatenate([grams[:1], grams[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + hashes)
        yield grams >> np.uint64(spare if level else 0), place >= level


def vocabulary(texts: DataFrame) -> tuple[int, int]:
    """(distinct tokens, tokens) of all texts, each with an end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def own_words() -> pa.RecordBatch:
            found = distinct(np.concatenate(held))
            found = found[found != START]
            times = np.zeros(len(found), np.int64)
            times[0] = n
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["word", "n"])

        for batch in batches:
            if len(batch):
                hashes, place = tokens(pa.Table.from_batches([batch]))
                held.append(distinct(hashes))
                n += np.count_nonzero(place)
            if sum(map(len, held)) > 1 << 20:
                yield own_words()
                held, n = [], 0
        if held:
            yield own_words()

    found = texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return tuple(found.agg(F.count("word"), F.coalesce(F.sum("n"), F.lit(0))).first())


def score_texts(
    df: DataFrame, learn: Column, *, key: str = "doc_id", text: str = "text", order: int = ORDER
) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Tokens are the words between ASCII white space, A-Z as a-z, and one end for each text.
    The model learns from the rows where ``learn`` is true: ``train_tokens`` tokens, and
    ``n_known`` tokens of a text are among them. ``base_score`` adds up the decimal logarithms
    of ``(count + 0.5) / (train_tokens + 0.5 * (distinct + 1))``, ``score`` those of the model,
    which mixes that share with the shares of the token after the last ``order - 1``
    tokens or fewer. Null and empty texts are one end. Repeated rows count and are
    scored each; other columns are not returned.
    """
    kind = df.schema[key].dataType.simpleString()
    size = df.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    n_groups = 1 + size // GROUP_BYTES
    n_ranges = -(-n_groups // GROUPS_A_RANGE)
    spare = max(0, 64 - SPREAD_BITS - int(size).bit_length())
    source = df.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    ).withColumn("part", F.pmod(F.xxhash64("key", "text"), F.lit(n_groups)))

    def count(group: pa.Table) -> pa.Table:
        hashes, place = tokens(group)
        learnt = np.repeat(group["learn"].to_numpy(), np.diff(np.flatnonzero(place == 0), append=len(place)))
        rows = []
        for level, (grams, there) in enumerate(levels(hashes, place, order, spare)):
            own, seen = distinct(grams[there]), np.sort(grams[there & learnt])
            times = np.searchsorted(seen, own, "right") - np.searchsorted(seen, own)
            top = 64 - (spare if level else 0)
            edges = np.searchsorted(own, np.array([i * 2**top // n_ranges for i in range(1, n_ranges)], np.uint64))
            for i, (a, b) in enumerate(zip([0, *edges], [*edges, len(own)])):
                if a < b:
                    rows.append((i, level, packed(np.diff(own[a:b], prepend=np.uint64(0))), packed(times[a:b])))
        bucket, level, grams, times = zip(*rows)
        part = [group["part"][0].as_py()] * len(rows)
        return pa.table({"bucket": bucket, "part": part, "level": level, "grams": grams, "times": times})

    def add_up(group: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpacked(g), dtype=np.uint64) for g in group["grams"].to_pylist()]
        _, _, number = numbered(np.concatenate(grams))
        times = np.concatenate([unpacked(t) for t in group["times"].to_pylist()])
        total = np.bincount(number, times).astype(np.int64)
        own = np.split(total[number], np.cumsum([len(g) for g in grams])[:-1])
        return pa.table(
            {
                "part": group["part"],
                "bucket": group["bucket"],
                "level": group["level"],
                "totals": [packed(t) for t in own],
            }
        )

    sent = source.groupBy("part").applyInArrow(count, "bucket long, part long, level long, grams binary, times binary")
    totals = sent.groupBy("level", "bucket").applyInArrow(add_up, "part long, bucket long, level long, totals binary")
    n_words, n_tokens = vocabulary(source.filter("learn"))
    mass = n_tokens + 0.5 * (n_words + 1)

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        hashes, place = tokens(texts)
        totals = totals.sort_by([("level", "ascending"), ("bucket", "ascending")])
        trie = None
        for level, (grams, there) in enumerate(levels(hashes, place, order, spare)):
            held = totals.filter(pc.equal(totals["level"], level))["totals"].to_pylist()
            times = np.concatenate([unpacked(t) for t in held] or [np.zeros(0, np.uint64)]).astype(np.int64)
            if trie is None:
                known = times > 0
                _, _, word = numbered(grams)
                base = np.log10((times + 0.5) / mass)[word]
                word = np.where(known, np.cumsum(known) - 1, -1)[word]
                trie = Trie(word, times[known], (times[known] + 0.5) / mass, 0.5 / mass)
            else:
                at = np.flatnonzero(there)
                _, first, number = numbered(grams[at])
                trie.add(at, number, at[first], times)
        starts = np.flatnonzero(place == 0)
        counted = place > 0
        sums = [np.add.reduceat(np.where(counted, v, 0), starts) for v in (counted, word >= 0, base, np.log10(trie.scores))]
        return pa.table(
            {
                "key": texts["key"],
                "n_tokens": sums[0].astype(np.int64),
                "n_known": sums[1].astype(np.int64),
                "train_tokens": np.full(len(texts), n_tokens),
                "base_score": sums[2],
                "score": sums[3],
            }
        )

    scored = source.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.toDF(key, "n_tokens", "n_known", "train_tokens", "base_score", "score")
