"""Ranked search for documents that share rare terms with a query.

Documents are scored where they lie: each task collects the postings of the query
terms in a block of documents and answers every query on them term at a time, rarest
first. A document gets an accumulator only while the terms that are left could still
lift a new one to the score of the best ``top`` so far; after that only existing
accumulators are updated, so all scores stay exact. The best of each block are then
ranked together.

Terms are stretches of ASCII letters, digits and all other non-ASCII characters, with A-Z
as a-z. Their weights and the mean length come from all documents, in a pass of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classbook.llm.texts import buffers, byte_set, large_text, slices, words

TERM_BYTES = byte_set(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
QUERY_BYTES = 4 << 20  # text of the queries that are answered in one pass over the documents
BLOCK_POSTINGS = 1 << 21
BLOCK_DOCUMENTS = 1 << 15


class Queries(NamedTuple):
    """The distinct terms of query ``i`` are ``terms[at[i]:at[i + 1]]``, places in ``vocabulary``."""

    ids: pa.Array
    vocabulary: np.ndarray
    at: np.ndarray
    terms: np.ndarray
    times: np.ndarray


def parse_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    hashes, _, first = words(*buffers(large_text(texts)), TERM_BYTES)
    vocabulary, place = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), np.diff(first))
    pairs, times = np.unique(owner * max(1, len(vocabulary)) + place, return_counts=True)
    at = np.searchsorted(pairs, np.arange(len(ids) + 1) * max(1, len(vocabulary)))
    return Queries(ids, vocabulary, at, pairs % max(1, len(vocabulary)), times)


def postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of the vocabulary in the texts, and the number of terms of each text."""
    hashes, _, first = words(*buffers(texts), TERM_BYTES)
    lengths = np.diff(first)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[place] == hashes)
    owner = np.searchsorted(first, hit, "right") - 1
    pairs, times = np.unique(owner * len(vocabulary) + place[hit], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times, lengths


def best_documents(
    queries: Queries, weight: np.ndarray, ids: np.ndarray, text: np.ndarray, term: np.ndarray, gain: np.ndarray, top: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the ``top`` documents of a block; ``gain`` is what a posting adds to a score."""
    order = np.argsort(term, kind="stable")
    text, gain = text[order], gain[order]
    start = np.searchsorted(term[order], np.arange(len(queries.vocabulary) + 1))
    held = np.flatnonzero(np.diff(start))
    highest = np.zeros(len(queries.vocabulary), np.int64)
    if len(held):
        highest[held] = np.maximum.reduceat(gain, start[held])
    score = np.zeros(len(ids), np.int64)
    for i in range(len(queries.at) - 1):
        own = slice(queries.at[i], queries.at[i + 1])
        terms, times = queries.terms[own], queries.times[own]
        rarest = np.argsort(-weight[terms], kind="stable")
        terms, times = terms[rarest], times[rarest]
        left = np.cumsum((highest[terms] * times)[::-1])[::-1]  # most that a document can still gain
        touched, growing = [], True
        for t, n, most in zip(terms, times, left):
            docs, gains = text[start[t] : start[t + 1]], gain[start[t] : start[t + 1]] * n
            if growing and touched:
                scored = np.concatenate(touched)
                if len(scored) >= top:
                    growing = most >= np.partition(score[scored], len(scored) - top)[len(scored) - top]
            if growing:
                touched.append(docs[score[docs] == 0])
            else:
                known = score[docs] > 0
                docs, gains = docs[known], gains[known]
            score[docs] += gains
        found = np.concatenate(touched) if touched else np.zeros(0, np.int64)
        found = np.unique(found[score[found] > 0])
        first = found[np.lexsort((ids[found], -score[found]))[:top]]
        yield i, ids[first], score[first].copy()
        score[found] = 0


def search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    top: int = 10,
) -> DataFrame:
    """(query_key, rank, key, score) of the ``top`` documents of each query.

    All scores are whole numbers. With N the documents that hold a term, L all their
    terms and n those of one document, a term on df documents weighs
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and its tf occurrences add
    ``weight * (1000000000 * tf div (1000 * tf + 8 * m))``, where m is
    ``25 + 75 * n * N div L``. Terms repeated in a query count again. Equal scores are
    ranked by key; documents of score 0 are left out.

    Null and empty texts hold no terms. Documents without a key count for the weights
    but are not found. Queries of one key are one query of all their texts; those without
    terms find nothing. Keys of documents are long numbers; other columns are not
    returned. Queries are answered in passes of about ``QUERY_BYTES`` of their text.
    """
    kind = queries.schema[query_key].dataType.simpleString()
    asked = queries.select(F.col(query_key).alias("query"), F.col(query_text).cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = None
    for i in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == i)
        held = part.groupBy("query").agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text")).toArrow()
        ranked = _search_block(source, parse_queries(held["query"].combine_chunks(), held["text"].combine_chunks()), kind, top)
        found = ranked if found is None else found.union(ranked)
    return found.toDF(query_key, "rank", key, "score")


def _search_block(source: DataFrame, queries: Queries, kind: str, top: int) -> DataFrame:
    """The ranked documents of queries whose terms fit into every task."""
    shared = source.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        rows, n_docs, n_terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                _, term, _, lengths = postings(large_text(part.column("text")), vocabulary)
                rows += np.bincount(term, minlength=len(rows))
                n_docs, n_terms = n_docs + np.count_nonzero(lengths), n_terms + lengths.sum()
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, [-1, -2])), pa.array(np.append(rows[used], [n_docs, n_terms]))], names=["term", "n"]
        )

    totals = {}
    if len(queries.vocabulary):
        counted = source.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        totals = {r["term"]: r["n"] for r in counted.collect()}  # at most one row for each term of the queries
    n_docs, n_terms = totals.get(-1, 0), totals.get(-2, 0)
    weight = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(queries.vocabulary))],
        np.int64,
    )
    plan = source.sparkSession.sparkContext.broadcast((queries, weight))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = plan.value
        held, n_held, n_postings = [], 0, 0

        def best() -> Iterator[pa.RecordBatch]:
            ids, text, term, gain = (np.concatenate(c) for c in zip(*held))
            for i, found, score in best_documents(queries, weight, ids, text, term, gain, top):
                yield pa.RecordBatch.from_arrays(
                    [queries.ids.take(pa.array([i] * len(found), pa.int64())), pa.array(found), pa.array(score)], names=["query", "id", "score"]
                )

        for batch in batches:
            for part in slices(batch, "text"):
                text, term, times, lengths = postings(large_text(part.column("text")), queries.vocabulary)
                m = 25 + 75 * lengths[text] * n_docs // n_terms
                gain = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * m))
                held.append((part.column("id").to_numpy(), text + n_held, term, gain))
                n_held, n_postings = n_held + len(part), n_postings + len(text)
                if n_held >= BLOCK_DOCUMENTS or n_postings >= BLOCK_POSTINGS:
                    yield from best()
                    held, n_held, n_postings = [], 0, 0
        if held:
            yield from best()

    keyed = source.filter(F.col("id").isNotNull() if n_terms else F.lit(False))
    scored = keyed.mapInArrow(answer, f"query {kind}, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("query", "rank", "id", "score")
