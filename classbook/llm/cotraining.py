"""A quality classifier trained on two views that teach each other.

One logistic model sees the words and characters of a text, the other only
what is known about the page: its source, language and size. In each round
both judge all unlabelled documents where they lie, and count the features of those they
are sure of for the other view. Only these counts, one row a feature, come back;
with the counts of the labelled rows they say how telling each feature is. A
held-out part of the labels then calibrates both views and weighs them into one
probability.

At most ``MAX_LABELLED`` labelled documents are trained on, chosen by the hash of their ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.hot_keys import narrow
from classbook.llm.texts import SLICE_BYTES, buffers, distinct, large_text, mix, slices, words

MAX_LABELLED = 12_000
ROUNDS = 3
SURE = 0.98
TAUGHT = 0.3  # what a document labelled by the other view counts
TELLING = 3.5  # standard errors at which a feature gets half of its log odds
FEATURES = 1 << 18
PIECES = 32  # in which feature counts are added up
SHAPES = 9
_CLASSES = [b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*@^~=|<>{}[]_\\+", b"!?", b".,;:", b" ", b"\n"]


@dataclass
class Rows:
    """Sparse rows: features ``index[at[i]:at[i+1]]`` of row i, all of equal weight."""

    index: np.ndarray
    at: np.ndarray

    def take(self, rows: np.ndarray) -> "Rows":
        size = np.diff(self.at)[rows]
        at = np.concatenate([[0], np.cumsum(size)])
        return Rows(self.index[np.repeat(self.at[rows] - at[:-1], size) + np.arange(at[-1])], at)

    def score(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.index], dtype=np.float64)])
        return sums[self.at[1:]] - sums[self.at[:-1]]


def _shape_features(data: np.ndarray, offsets: np.ndarray, n_words: np.ndarray, n_distinct: np.ndarray) -> np.ndarray:
    """Feature numbers for coarse shares of character classes, word length and repetition."""
    size = np.maximum(np.diff(offsets), 1)
    out = []
    for i, members in enumerate(_CLASSES):
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        out.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    out.append(np.minimum(size / np.maximum(n_words, 1) / 40, 1))
    out.append(n_distinct / np.maximum(n_words, 1))
    levels = np.minimum(np.sqrt(np.stack(out, axis=1)) * 24, 24).astype(np.int64)
    return np.arange(SHAPES) * 32 + levels


def text_rows(texts: pa.Array) -> Rows:
    """The distinct words of each text, and its shape, as feature numbers."""
    data, offsets = buffers(texts)
    hashes, _, first = words(data, offsets)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n).astype(np.uint64)
    place = (hashes >> np.uint64(40)).astype(np.int64) % (FEATURES - 512) + 512
    pairs = distinct(owner.astype(np.int64) * FEATURES + place)
    shape = _shape_features(data, offsets, n, np.bincount(pairs // FEATURES, minlength=len(n)))
    both = np.sort(np.concatenate([pairs, (np.arange(len(n))[:, None] * FEATURES + shape).ravel()]))
    return Rows(both % FEATURES, np.searchsorted(both, np.arange(len(n) + 1) * FEATURES))


def page_rows(columns: Sequence[pa.Array], sizes: np.ndarray) -> Rows:
    """Each metadata value, each pair of them and the size class as feature numbers."""
    codes = [np.floor(np.log2(np.maximum(sizes, 1)) * 2).astype(np.uint64)]
    for column in columns:
        values = column.cast(pa.large_string()).fill_null("").dictionary_encode()
        marks = [xxhash.xxh64_intdigest(v) for v in values.dictionary.to_pylist()]
        codes.append(np.array([*marks, 0], np.uint64)[values.indices.to_numpy()])
    features = [mix(c + np.uint64(i + 1)) for i, c in enumerate(codes)]
    features.append(mix(sum(codes[1:], np.zeros(len(sizes), np.uint64))))
    index = np.stack(features, axis=1) % np.uint64(FEATURES)
    return Rows(index.astype(np.int64).ravel(), np.arange(len(sizes) + 1) * len(features))


def fit(rows: Rows, target: np.ndarray, taught: np.ndarray, epochs: int = 60) -> np.ndarray:
    """Weights of a regularised logistic model (last entry: bias), by adaptive gradient steps.

    ``taught`` counts the features of documents of either class that the other view
    labelled. Features are scaled by their smoothed log odds over all documents, so that
    rare but telling words count from the first step; the less these differ from chance, the
    more they are shrunk.
    """
    weight = np.ones(len(target))
    owner = np.repeat(np.arange(len(target)), np.diff(rows.at))
    negative, positive = (
        np.bincount(rows.index, (target == c)[owner], FEATURES) + TAUGHT * taught[c][:-1] for c in (0, 1)
    )
    total = [max((target == c).sum() + TAUGHT * taught[c][-1], 1) for c in (1, 0)]
    odds = np.log((positive + 1) / (total[0] + 2)) - np.log((negative + 1) / (total[1] + 2))
    surprise = odds**2 / (1 / (positive + 1) + 1 / (negative + 1))
    scale = odds * surprise / (surprise + TELLING**2)
    factors, bias = np.full(FEATURES, 0.1), float(np.log(max(target.sum(), 1) / max((1 - target).sum(), 1)))
    squares, bias_square = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(epochs):
        margin = rows.score(factors * scale) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) * weight / weight.sum()
        slope = np.bincount(rows.index, error[owner], FEATURES) * scale + 1e-6 * factors
        squares += slope**2
        bias_square += error.sum() ** 2
        factors -= 0.1 * slope / np.sqrt(squares)
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return np.append(factors * scale, bias)


def _calibrate(margins: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights and bias that turn the columns of ``margins`` into log odds (Newton steps)."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - target) + 1e-2 * w)
    return w


@dataclass
class Model:
    text: np.ndarray
    page: np.ndarray
    blend: np.ndarray

    def margins(self, text: Rows, page: Rows) -> np.ndarray:
        found = [text.score(self.text[:-1]) + self.text[-1], page.score(self.page[:-1]) + self.page[-1]]
        return np.clip(np.column_stack(found), -30, 30)

    def probability(self, text: Rows, page: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(text, page) @ self.blend[:-1] + self.blend[-1], -30, 30)))


def count_sure(views: Sequence[Rows], weights: Sequence[np.ndarray], scales: Sequence[np.ndarray], found: np.ndarray) -> None:
    """Add to ``found`` (view, class, feature; last: documents) what the other view is sure of."""
    for other, (view, w, scale) in enumerate(zip(views, weights, scales)):
        p = 1 / (1 + np.exp(-np.clip((view.score(w[:-1]) + w[-1]) * scale[0] + scale[1], -30, 30)))
        for c, sure in enumerate((p <= 1 - SURE, p >= SURE)):
            rows = np.flatnonzero(sure)
            if len(rows):
                found[1 - other, c] += np.bincount(views[1 - other].take(rows).index, minlength=FEATURES + 1).astype(np.uint32)
                found[1 - other, c, -1] += len(rows)


def cotrain(
    text: Rows, page: Rows, target: np.ndarray, teach: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray], rounds: int = ROUNDS
) -> Model | None:
    """Train on labelled rows; ``teach`` returns the counts of :func:`count_sure` over all unlabelled ones.

    None if the labels do not hold both classes.
    """
    if len(np.unique(target)) < 2:
        return None
    every = np.arange(len(target))
    held = every[::5] if len(every) >= 50 else every
    own = np.setdiff1d(every, held) if len(every) >= 50 else every
    if len(np.unique(target[own])) < 2:
        own = every
    views, taught = [text, page], np.zeros((2, 2, FEATURES + 1))
    for turn in range(rounds + 1):
        weights = [fit(view.take(own), target[own], more) for view, more in zip(views, taught)]
        if turn < rounds:
            scales = [_calibrate((v.take(held).score(w[:-1]) + w[-1])[:, None], target[held]) for v, w in zip(views, weights)]
            taught = teach(weights, scales)
    model = Model(*weights, np.zeros(3))
    model.blend = _calibrate(model.margins(text.take(held), page.take(held)), target[held])
    return model


def classify(
    df: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    page: Sequence[str] = ("source", "lang"),
    label: str = "label",
    threshold: float = 0.5,
    rounds: int = ROUNDS,
) -> DataFrame:
    """``df`` with ``score`` (probability of label 1) and ``kept`` (score >= threshold).

    ``labels`` holds (key, label) with labels 0 and 1; other values, and keys
    with contradicting labels, are ignored. Null texts count as empty, null
    metadata as a value of its own. If the labels lack a class, nothing can be
    told apart: the score is 0.5 and every row is kept. Repeated rows get
    equal scores.
    """
    rated = (
        labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .filter("label = other")
        .select("key", F.col("label").cast("int").alias("label"))
    )
    # The sample is bounded by its parameter, so it can be broadcast and trained on in one place.
    chosen = rated.orderBy(F.xxhash64("key"), "key").limit(MAX_LABELLED)
    source = df.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text"), *[F.col(c).cast("string").alias(f"p{i}") for i, c in enumerate(page)]
    )
    known = source.join(F.broadcast(chosen), "key").limit(2 * MAX_LABELLED)
    model = _train(known, source.join(narrow(rated.select("key").checkpoint()), "key", "left_anti"), len(page), rounds)

    fields = df.schema
    names = [f"c{i}" for i in range(len(fields))]
    at = [df.columns.index(c) for c in (text, *page)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for part in slices(batch, names[at[0]]):
                texts = large_text(part.column(at[0]))
                if weights is None:
                    score = np.full(len(part), 0.5)
                else:
                    sizes = np.diff(buffers(texts)[1])
                    score = weights.probability(text_rows(texts), page_rows([part.column(i) for i in at[1:]], sizes))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array(score >= threshold)], names=[*names, "score", "kept"]
                )

    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, fields)) + ", score double, kept boolean"
    scored = df.toDF(*names).mapInArrow(run, schema)
    own = [c for c in df.columns if c not in ("score", "kept")]
    return scored.select(*[F.col(names[df.columns.index(c)]).alias(c) for c in own], "score", "kept")


def _views(part: pa.RecordBatch, n_page: int) -> list[Rows]:
    texts = large_text(part.column("text"))
    return [text_rows(texts), page_rows([part.column(f"p{i}") for i in range(n_page)], np.diff(buffers(texts)[1]))]


def _train(labelled: DataFrame, unlabelled: DataFrame, n_page: int, rounds: int) -> Model | None:
    """Fit on the bounded sample of labelled rows and on all unlabelled ones.

    Executors turn texts into feature numbers, and sum up the features of unlabelled ones.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lists = [
                    pa.ListArray.from_arrays(pa.array(r.at, pa.int32()), pa.array(r.index, pa.int32())) for r in _views(part, n_page)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").cast(pa.string()), part.column("label").cast(pa.int32()), *lists],
                    names=["key", "label", "words", "page"],
                )

    def teach(weights: list[np.ndarray], scales: list[np.ndarray]) -> np.ndarray:
        shared = unlabelled.sparkSession.sparkContext.broadcast((weights, scales))

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((2, 2, FEATURES + 1), np.uint32)
            for batch in batches:
                for part in slices(batch, "text", 4 * SLICE_BYTES):
                    count_sure(_views(part, n_page), *shared.value, found)
            pieces = [p.tobytes() for p in np.array_split(found.ravel(), PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(pieces)], names=["piece", "counts"])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
                    sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([n.tobytes() for n in sums.values()], pa.binary())], names=["piece", "counts"]
            )

        schema = "piece int, counts binary"
        told = unlabelled.mapInArrow(judge, schema).repartition(PIECES, "piece").mapInArrow(add_up, schema).toArrow()
        pieces = dict(zip(told["piece"].to_pylist(), told["counts"].to_pylist()))
        if not pieces:
            return np.zeros((2, 2, FEATURES + 1))
        return np.frombuffer(b"".join(pieces[i] for i in range(PIECES)), np.int64).reshape(2, 2, -1)

    table = labelled.mapInArrow(describe, "key string, label int, words array<int>, page array<int>").toArrow()
    table = table.sort_by([("key", "ascending"), ("label", "ascending")])
    views = []
    for name in ("words", "page"):
        lists = table[name].combine_chunks()
        size = np.array([len(x) for x in lists] if len(lists) else [], np.int64)
        views.append(Rows(lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(size)])))
    return cotrain(*views, table["label"].to_numpy(), teach, rounds)
