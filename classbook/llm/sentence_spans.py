"""Removal of passages that repeat across documents, by runs of sentences.

From every sentence of every text starts a run, and at every sentence ends one:
as many consecutive sentences as it takes to have ``MIN_SENTENCES`` and
``MIN_WORDS``, or ``LONG_WORDS`` in fewer sentences. Together they cover any
repeated passage of that size up to both its ends. Runs are hashed and grouped
over all texts. The first place of a run (smallest key, then position) stays;
sentences that any later place covers go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.hot_keys import look_up
from classbook.llm.texts import large_text

MIN_SENTENCES = 3
MIN_WORDS = 25
LONG_WORDS = 45
# A sentence with the white space after it; the matches cover a whole text.
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+$")


def runs(text: str) -> Iterator[tuple[int, int, int]]:
    """(hash, first sentence, sentence after the last) of each run of the text."""
    sentences = SENTENCE.findall(text)
    marks = b"".join([xxhash.xxh64_digest(s.strip()) for s in sentences])
    sizes = [len(s.split()) for s in sentences]
    start = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        first = start
        while _enough(end - start, total):
            total -= sizes[start]
            start += 1
        # Starts whose shortest run ends here, or else the nearest start that a run ending here reaches back to.
        for begin in range(max(0, min(first, start - 1)), start):
            mark = xxhash.xxh64_intdigest(marks[8 * begin : 8 * end])
            yield mark - (1 << 63), begin, end


def _enough(sentences: int, words: int) -> bool:
    return sentences >= MIN_SENTENCES and words >= MIN_WORDS or words >= LONG_WORDS


def without(text: str, covered: list[tuple[int, int]]) -> tuple[str, int, int]:
    """(what is left, sentences, sentences removed)."""
    sentences = SENTENCE.findall(text)
    if not covered:
        return text, len(sentences), 0
    gone = {i for start, end in covered for i in range(start, end)}
    return "".join(s for i, s in enumerate(sentences) if i not in gone), len(sentences), len(gone)


def remove_repeated_spans(df: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_sentences, n_removed, text) of every row, without repeated passages.

    Passages count wherever they stand, also twice in one text. Null and empty
    texts become empty. Rows with equal keys count as copies of one document
    and do not take passages from each other; rows of null key are one
    document too. Other columns are not returned.
    """
    kind = df.schema[key].dataType.simpleString()
    source = df.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, found = large_text(batch.column(1)), [], []
            for i in range(len(batch)):
                own = list(runs(texts[i].as_py()))
                found.extend(own)
                rows.extend([i] * len(own))
            marks, starts, ends = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int32())),
                    pa.array(marks, pa.int64()),
                    pa.array(starts, pa.int32()),
                    pa.array(ends, pa.int32()),
                ],
                names=["key", "mark", "start", "end"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = large_text(batch.column("text"))
            left = [
                without(t.as_py(), [(s["start"], s["end"]) for s in spans.as_py() or []])
                for t, spans in zip(texts, batch.column("spans"))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array([n for _, n, _ in left], pa.int64()),
                    pa.array([n for _, _, n in left], pa.int64()),
                    pa.array([t for t, _, _ in left], pa.string()),
                ],
                names=["key", "n_sentences", "n_removed", "text"],
            )

    spans = source.mapInArrow(find, f"key {kind}, mark long, start int, end int")
    place = F.struct(F.col("key").alias("k"), F.col("start").alias("s"))
    repeated = (
        spans.groupBy("mark")
        .agg(F.count("mark").alias("n"), F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first != last")
        .drop("last")
    )
    later = (
        look_up(spans, repeated, "mark", count="n")
        .filter(place != F.col("first"))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .withColumnRenamed("key", "owner")
    )
    joined = source.join(later, F.col("key").eqNullSafe(F.col("owner")), "left").select("key", "text", "spans")
    cleaned = joined.mapInArrow(cut, f"key {kind}, n_sentences long, n_removed long, text string")
    return cleaned.toDF(key, "n_sentences", "n_removed", text)
