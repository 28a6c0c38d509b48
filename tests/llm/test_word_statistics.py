"""Repeated words, lexical search and the n-gram model against plain restatements.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from classbook.llm import language_model, lexical_search, ngram_trie, periodic_runs
from classbook.llm.texts import slices

WORDS = ["alpha", "Beta", "beta", "gamma's", "ñandú", "漢字", "x", "42", "-"]
SCHEMA = "doc_id long, text string, key string, part string, query string, id string, score string"


def invented_texts():
    rng = random.Random(11)
    texts = [None, "", " \t\n", "x", "x x x x x x", "x " * 5, "a b a b " * 4, "Beta beta " * 9]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(0, 80):
            words += [rng.choice(WORDS[: rng.randint(1, 9)]) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 1, 4, 7])
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[20:25] + ["word " * 3 + " ".join(str(i) for i in range(60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k", "p", "q", "i", "s") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return [w for w in (text or "").translate(dict.fromkeys([*range(9, 14)], " ")).split(" ") if w]


def plain_runs(words):
    found = []
    for period in range(1, min(len(words) // 4, 40) + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            part = words[start : start + length]
            if length >= max(6, 4 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(docs, no_docs):
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    told = {r["doc_id"]: r for r in periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs)).collect()}
    n_runs = 0
    for i, text in enumerate(invented_texts()):
        words = split(text)
        runs = plain_runs(words)
        n_runs += len(runs)
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert [tuple(r) for r in got[i]["runs"]] == runs, i
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (told[i]["n_runs"], *(told[i][c] for c in ("start", "length", "period"))) == (len(runs), *best)
    assert n_runs > 100
    assert periodic_runs.collapse_runs(no_docs).count() == 0


def test_runs_in_sequences_of_few_symbols():
    rng = random.Random(2)
    for _ in range(300):
        texts = [[rng.randint(0, rng.choice([1, 2])) for _ in range(rng.randint(0, 50))] for _ in range(3)]
        first = np.cumsum([0, *map(len, texts)])
        start, end, period = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), first)
        want = [(s + f, s + f + n, p) for t, f in zip(texts, first.tolist()) for s, n, p in plain_runs(t)]
        assert list(zip(start.tolist(), end.tolist(), period.tolist())) == want


def search_terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c > "\x7f" or c.isalnum() else " " for c in lower).split(" ")


def test_search_matches_brute_force(spark, docs, no_docs, monkeypatch):
    terms = {i: Counter(t for t in search_terms(text) if t) for i, text in enumerate(invented_texts())}
    lengths = {i: sum(c.values()) for i, c in terms.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    df = Counter(t for c in terms.values() for t in c)
    rng = random.Random(4)
    asked = {i: " ".join(rng.choice([*WORDS, "unheard", "59999", "7"]) for _ in range(rng.randint(1, 9))) for i in range(40)}
    asked |= {40: None, 41: "", 42: "unheard"}
    want = []
    for item, text in asked.items():
        scores = Counter()
        for term in search_terms(text):
            if not term:
                continue
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for i, own in terms.items():
                if own[term]:
                    m = 25 + 75 * lengths[i] * n // total
                    scores[i] += weight * (10**9 * own[term] // (1000 * own[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    queries = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    for block in (1 << 15, 20):
        # Small blocks and small passes must not change the result.
        monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400 if block == 20 else 4 << 20)
        monkeypatch.setattr(lexical_search, "slices", lambda batch, column: slices(batch, column, 2000))
        assert sorted(map(tuple, lexical_search.search(docs, queries).collect())) == sorted(want)
    assert lexical_search.search(no_docs, queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def plain_scores(texts, learn, order=3):
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    rows = [["<s>", *split(t), "</s>"] for t in lower]
    counts = Counter(
        tuple(row[i : i + k]) for row, use in zip(rows, learn) if use for k in range(1, order + 1) for i in range(len(row) - k + 1)
    )
    words = {g[0]: c for g, c in counts.items() if len(g) == 1 and g != ("<s>",)}
    total, distinct = sum(words.values()), len(words)

    def likely(row, i):
        p = (words.get(row[i], 0) + 0.5) / (total + 0.5 * (distinct + 1))
        for k in range(2, order + 1):
            if i >= k - 1 and (seen := counts[tuple(row[i - k + 1 : i])]):
                weight = ngram_trie.TRUST * seen / (seen + ngram_trie.HALF_TRUST)
                p = weight * counts[tuple(row[i - k + 1 : i + 1])] / seen + (1 - weight) * p
        return p

    for row in rows:
        known = sum(w in words for w in row[1:])
        base = sum(math.log10((words.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in row[1:])
        yield len(row) - 1, known, total, base, sum(math.log10(likely(row, i)) for i in range(1, len(row)))


@pytest.mark.parametrize("group_bytes, order", [(32 << 20, 3), (10_000, 3), (10_000, 4), (10_000, 2)])
def test_model_matches_brute_force(docs, no_docs, monkeypatch, group_bytes, order):
    monkeypatch.setattr(language_model, "GROUP_BYTES", group_bytes)
    texts = invented_texts()
    scored = language_model.score_texts(docs, F.col("doc_id") % 3 != 0, order=order)
    got = {r["doc_id"]: tuple(r)[1:] for r in scored.collect()}
    for i, want in enumerate(plain_scores(texts, [i % 3 != 0 for i in range(len(texts))], order)):
        assert got[i][:3] == want[:3], i
        assert got[i][3] == pytest.approx(want[3], abs=1e-6)
        assert got[i][4] == pytest.approx(want[4], abs=0.001 * want[0] + 1e-6)  # stored in steps of 1/2048
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0
    nothing_learnt = language_model.score_texts(docs, F.lit(None).cast("boolean")).filter("n_known > 0 or train_tokens > 0")
    assert nothing_learnt.count() == 0


def test_rising_numbers_find_and_return_all():
    rng = np.random.default_rng(6)
    for high in (3, 1000, 10**6, 10**12):
        values = np.unique(rng.integers(0, high, 500))
        with ngram_trie.tempfile.TemporaryFile() as file:
            held = ngram_trie.RisingNumbers(values, file)
            assert (held[np.arange(len(values))] == values).all()
            asked = np.concatenate([values, rng.integers(0, 2 * high, 500)])
            place = held.find(asked)
            assert ((place >= 0) == np.isin(asked, values)).all() and (values[place[place >= 0]] == asked[place >= 0]).all()
