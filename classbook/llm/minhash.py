"""MinHash fingerprints of documents over five-word shingles.

Each of ``PERMUTATIONS`` universal hash functions reorders the shingles of a
text; the fingerprint keeps 16 bits of the smallest value under each. The share
of equal positions of two fingerprints estimates the Jaccard similarity of the
shingle sets.

To find near copies, fingerprints are cut into bands. Texts that agree on a
whole band are candidates, and their shingle sets are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.ngram_join import set_hashes, text_sets, verified_groups
from classbook.llm.texts import buffers, large_text, mix, shingles, slices, words

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BAND = 6  # positions in a band: of pairs with similarity 0.8, 99.8 % agree on one of the 21 bands
_rng = np.random.default_rng(31)
_FACTORS = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit numbers for each large string."""
    hashes, _, first = words(*buffers(texts))
    found, at = shingles(hashes, first, SHINGLE_WORDS)
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        spread = np.empty_like(found)
        for i in range(PERMUTATIONS):
            np.multiply(found, _FACTORS[i], out=spread)
            np.add(spread, _SHIFTS[i], out=spread)
            out[filled, i] = np.minimum.reduceat(spread, at[filled]) >> np.uint64(40) & np.uint64(0xFFFF)
    return out


def fingerprints(
    df: DataFrame,
    texts: Mapping[str, str],
    *,
    keep: Sequence[str] = ("doc_id",),
    likeness: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """The ``keep`` columns and a hexadecimal fingerprint of each text column.

    ``texts`` maps text columns to the names of their fingerprints;
    ``likeness`` maps further output columns to two text columns whose
    fingerprints to compare (0 to 1). Whole texts count. Equal texts have equal
    fingerprints; null and empty texts and texts of white space all have the
    fingerprint of the empty set, which is like itself and nothing else. A
    text of fewer than five words is one shingle.
    """
    sources, compared = list(texts), dict(likeness or {})
    kept = [df.schema[c] for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t0"):
                columns = [large_text(part.column(len(kept) + i)) for i in range(len(sources))]
                # Texts that several columns hold are hashed once.
                coded = pa.concat_arrays(columns).dictionary_encode()
                marks = signatures(coded.dictionary)[coded.indices.to_numpy()]
                own = {s: marks[i * len(part) : (i + 1) * len(part)] for i, s in enumerate(sources)}
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))]
                    + [pa.array([row.astype(">u2").tobytes().hex() for row in own[s]], pa.string()) for s in sources]
                    + [pa.array((own[a] == own[b]).mean(axis=1), pa.float64()) for a, b in compared.values()],
                    names=[f"k{i}" for i in range(len(kept))]
                    + [f"f{i}" for i in range(len(sources))]
                    + [f"l{i}" for i in range(len(compared))],
                )

    schema = ", ".join(
        [f"k{i} {c.dataType.simpleString()}" for i, c in enumerate(kept)]
        + [f"f{i} string" for i in range(len(sources))]
        + [f"l{i} double" for i in range(len(compared))]
    )
    rows = df.select(
        *[F.col(c.name).alias(f"k{i}") for i, c in enumerate(kept)],
        *[F.col(s).cast("string").alias(f"t{i}") for i, s in enumerate(sources)],
    )
    return rows.mapInArrow(run, schema).toDF(*keep, *texts.values(), *compared)


def band_marks(marks: np.ndarray) -> np.ndarray:
    """A hash of each band of each fingerprint; bands at different places never share one."""
    n = PERMUTATIONS // BAND
    parts = marks[:, : n * BAND].reshape(len(marks), n, BAND).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, n + 1, dtype=np.uint64), (len(marks), n))
    for i in range(BAND):
        out = mix(out * np.uint64(1 << 16 | 1) + parts[:, :, i])
    return out


def near_copies(df: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) of every row.

    Two documents link when their fingerprints agree on a band and their sets of
    five-word shingles have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the smallest key reachable by links. Texts without
    words, null texts included, link with nothing, as do rows of null key.
    Rows with equal keys count as one document of several texts. Keys are long
    numbers; other columns are not returned.
    """
    source = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = large_text(part.column("text"))
                sets = text_sets(texts, SHINGLE_WORDS)
                bands = band_marks(signatures(texts)).view(np.int64)
                at = pa.array(np.arange(len(part) + 1) * bands.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(set_hashes(sets)),
                        pa.array(set_hashes([~s for s in sets])),
                        pa.ListArray.from_arrays(at, pa.array(bands.ravel())),
                    ],
                    names=["id", "n", "h", "g", "bands"],
                )

    base = source.mapInArrow(describe, "id long, n long, h long, g long, bands array<long>").checkpoint()
    # Equal sets are one class, which its smallest key stands for.
    classes = (
        base.filter("n > 0 and id is not null")
        .groupBy("h", "g")
        .agg(F.min("id").alias("member"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    banded = classes.select(F.col("member").alias("id"), F.explode("bands").alias("band"))
    # All texts of a band hang together by its smallest key, without listing their pairs.
    roots = banded.groupBy("band").agg(F.min("id").alias("root"), F.max("id").alias("last")).filter("root < last")
    near = banded.join(roots, "band").filter("id != root").select("id", "root")
    groups = verified_groups(source, base, classes.drop("bands"), near, k=SHINGLE_WORDS, percent=percent)
    return groups.toDF(key, "n_shingles", "component_id")
