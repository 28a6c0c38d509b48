"""Corpus operators against plain restatements, on small invented texts.

The texts, names and labels are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from classbook.llm import (
    cotraining,
    embedding_links,
    licenses,
    merge_dropout,
    minhash,
    ngram_join,
    packing,
    queries,
    sentence_spans,
    suffix_dedup,
    token_counts,
)
from classbook.llm.components import components
from pyspark.sql import functions as F

WORDS = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta", "iota", "kappa", "ñandú", "漢字"]
# Columns that operators use themselves, as a table may also have them.
SCHEMA = "doc_id long, text string, source string, lang string, key string, row string, n string, id string, score string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", ".", ",", str(rng.randint(0, 999))]) for _ in range(n))


def odd_texts():
    rng = random.Random(5)
    base, shared = prose(rng, 200), prose(rng, 60)
    near = base.split(" ")
    near[100] = "changed"
    return [
        base, base, " ".join(near), base.upper(), None, "", "  \n\t ", "x", "two words", "a" * 500,
        prose(rng, 80) + " " + shared, shared + " " + prose(rng, 80), prose(rng, 5000), "\0 odd ▁ \U0001f600",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", "k", "r", "n", "i", "s") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups_of(pairs, ids):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("root"), (F.col("id") + 1).alias("id"))
    assert {r["component"] for r in components(links, "id", "root").collect()} == {0}


def test_repeated_strings_match_brute_force(docs, no_docs):
    texts = {i: (t or "").encode() for i, t in enumerate(odd_texts())}
    size = suffix_dedup.LENGTH
    seen = Counter(t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1))
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(docs, carry=["row"]).collect()}
    assert len(got) == len(texts)
    for key, text in texts.items():
        covered = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                covered[i : i + size] = b"\1" * size
        kept = bytes(c for c, gone in zip(text, covered) if not gone)
        runs = len([r for r in bytes(covered).split(b"\0") if r])
        want = (len(text), sum(covered), runs, hashlib.sha256(kept).hexdigest(), "r")
        assert tuple(got[key][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "row")) == want, key
    assert suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def test_multikey_order_sorts_rows():
    words = np.random.default_rng(1).integers(0, 3, (500, 6)).astype(np.uint64)
    assert words[suffix_dedup.multikey_order(words)].tolist() == sorted(words.tolist())


@pytest.mark.parametrize("find, k, percent", [
    (lambda df: ngram_join.jaccard_groups(df, k=3, percent=90), 3, 90),
    (lambda df: ngram_join.jaccard_groups(df, k=5, percent=80), 5, 80),
    (minhash.near_copies, 5, 80),
])
def test_similar_documents_match_brute_force(docs, no_docs, find, k, percent):
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(odd_texts())}
    pairs = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = groups_of(pairs, sets)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in find(docs).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert find(no_docs).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 40))
    rows = [*base, *(base[:30] + rng.normal(size=(30, 40)) * 0.2), *base[:5]]
    vectors = [v.tolist() for v in rows] + [None, [], [0.0] * 40, [float("nan")] * 40, [None] * 40, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = np.array(rows)
    unit = usable / np.linalg.norm(usable, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    pairs = [(a, b) for a, b in zip(*np.nonzero(linked)) if a < b]
    assert len(pairs) > 5
    group = groups_of(pairs, range(len(vectors)))
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_links.link_embeddings(df).collect()}
    for i in range(len(vectors)):
        n = int(linked[i].sum()) - 1 if i < len(rows) else 0
        assert got[i] == (n, group[i], group[i] == i), i
    assert embedding_links.link_embeddings(df.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(docs, no_docs):
    rows = minhash.fingerprints(docs, {"text": "mark", "source": "other"}, likeness={"like": ("text", "source")}).collect()
    marks = {r["doc_id"]: r["mark"] for r in rows}

    def same(a, b):
        return np.mean([marks[a][i : i + 4] == marks[b][i : i + 4] for i in range(0, 512, 4)])

    assert marks[0] == marks[1] and marks[4] == marks[5] == marks[6] != marks[7]
    assert same(0, 2) > 0.8 and same(0, 12) < 0.1
    assert minhash.fingerprints(no_docs, {"text": "mark"}).count() == 0


def test_known_words_are_counted_without_splitting_them_again():
    counter = token_counts.PrefixCounter(vocabulary("byte_bpe_50k.json"))
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = ["", " ", "   a", "a  b", "a\n b", "a \n b", "a\n \nb", "a\n ", "a ", "it's 's\t x", "a \x1c b", "é  ü \n\n  z"]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    split, read = counter.split, []
    counter.split = lambda text: read.append(text) or split(text)
    counter.count("Some words, and " + "some words, and " * 1000)
    assert sum(map(len, read)) < 100


def test_token_counts_and_cuts_equal_the_library(docs, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path, budget=20).collect():
        text = odd_texts()[r["doc_id"]] or ""
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False))
        assert len(library.encode(text[: r["n_kept_chars"]])) <= 20
    counter = token_counts.counter(path)
    assert counter.prefixes(b" thanedble") == [len(library.encode(" thanedble"[:i])) for i in range(11)]
    assert counter.count("a<|endoftext|>b") == 3
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_dropout_tokens_decode_to_the_text(docs, no_docs):
    path = vocabulary("piece_bpe_32k.model")
    plain, first, again, other = (
        {r["doc_id"]: r for r in merge_dropout.encode_texts(docs, path, dropout=d, seed=s).collect()}
        for d, s in ((0.0, 0), (0.2, 1), (0.2, 1), (0.2, 2))
    )
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert plain[0]["tokens"] == library.encode(odd_texts()[0])
    assert all(r["lossless"] for r in [*plain.values(), *first.values()])
    assert first == again and first[0]["tokens"] != other[0]["tokens"] != plain[0]["tokens"]
    tokens = merge_dropout.encode_texts(docs, path, dropout=0.2)
    assert {r["doc_id"]: r["text"] for r in merge_dropout.decode_tokens(tokens, path).collect()} == {
        i: t or "" for i, t in enumerate(odd_texts())
    }
    assert merge_dropout.encode_texts(no_docs, path).count() == 0


def test_dropout_splits_a_word_anew_at_each_place(spark):
    path = vocabulary("piece_bpe_32k.model")
    df = spark.createDataFrame([(1, "department " * 2000), (2, "department " * 2000)], "doc_id long, text string")
    first, second = (r["tokens"] for r in merge_dropout.encode_texts(df, path, dropout=0.1, seed=1).orderBy("doc_id").collect())
    assert first != second
    codec = merge_dropout.codec(path, 0.1, 1)
    splits = Counter(" ".join(codec.pieces[i] for i in first).replace(" ▁", "\n▁").split("\n"))
    whole, tries = codec.segment("▁department", ())
    assert len(splits) > 10 and len(whole) == 1
    # The whole word stays where no try is skipped, or where another order of merges leads to it.
    assert splits["▁department"] > 0.9**tries * 2000 - 100


def test_new_words_are_segmented_together():
    codec = merge_dropout.DropoutCodec(vocabulary("piece_bpe_32k.model"), 0.3, 7)
    segment, single = codec.segment, []
    codec.segment = lambda word, skips: single.append(word) or segment(word, skips)
    ids, starts = codec.encode_all(["the department of international departments " * 20, "", "of 漢字"], [1, 2, 3])
    assert codec.decode(ids[: starts[1]].tolist()) == "the department of international departments " * 20
    assert starts[1] == starts[2] and codec.decode(ids[starts[2] :].tolist()) == "of 漢字"
    assert set(single) <= {"▁漢字"}


def test_each_candidate_merge_is_skipped_by_its_own_hash():
    codec = merge_dropout.DropoutCodec(vocabulary("piece_bpe_32k.model"), 0.3, 7)

    def mixed(x):
        for _ in range(2):
            x = (x ^ x >> 32) * 0xD6E8FEB86659FD93 % 2**64
        return x ^ x >> 32

    def plain(text, row):
        """One agenda a word, read from the start for each candidate."""
        out, before = [], Counter()
        for word in codec.chunks.findall("▁" + text.replace(" ", "▁")):
            own = word if len(word) <= merge_dropout.REPEATED_CHUNK else None
            hashed = merge_dropout.xxhash.xxh64_intdigest(word) if own else 0
            key = mixed((mixed((hashed + merge_dropout.xxhash.xxh64_intdigest(str(row), 7)) % 2**64) + before[own]) % 2**64)
            before[own] += 1
            parts, passed, turn = [(c, i) for i, c in enumerate(word)], set(), 0
            while True:
                pairs = [(codec.order[a + b], i, a + b, j) for (a, i), (b, j) in zip(parts, parts[1:]) if a + b in codec.order]
                pairs = [p for p in pairs if p[1:] not in passed]
                if not pairs:
                    break
                _, i, pair, j = min(pairs)
                if mixed((key + turn * 0x9E3779B97F4A7C15) % 2**64) < int(0.3 * 2**64):
                    passed.add((i, pair, j))
                else:
                    parts = [(pair, i) if at == i else (c, at) for c, at in parts if at != j]
                turn += 1
            for part, _ in parts:
                out += [codec.ids[part]] if part in codec.ids else [codec.byte_ids[b] for b in part.encode()]
        return out

    rng = random.Random(3)
    words = ["department", "international", "of", "a", "naïve", "漢字", "uncharacteristically-overlong", "x" * 40, "aaaaaaa"]
    for row in range(60):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(1, 40)))
        assert codec.encode(text, row) == plain(text, row), text
    # An edit at the start leaves the splits of the words behind it alone.
    tail = "the department of international affairs " * 5
    first, second = codec.encode("Yesterday " + tail, 1), codec.encode("Unexpectedly " + tail, 1)
    assert first[-20:] == second[-20:]


def test_boundaries_have_the_least_padding():
    lengths, counts = np.array([8, 16, 24, 80, 88, 400]), np.array([5, 1, 7, 3, 9, 1])
    ends = packing.boundaries(lengths, counts, 3)
    assert ends == [24, 88, 400]


def test_batches_fit_the_budget(docs, no_docs):
    rows = packing.pack(docs, packing.n_words(F.col("text")), buckets=3, budget=600).collect()
    assert len(rows) == len(odd_texts())
    size = Counter(r["batch"] for r in rows)
    for r in rows:
        assert r["length"] <= r["padded_length"] and r["batch_rows"] == size[r["batch"]]
        assert size[r["batch"]] == 1 or size[r["batch"]] * r["padded_length"] <= 600
    assert packing.pack(no_docs, F.length("text")).count() == 0


def test_batches_are_measured_in_tokens(spark, docs, tmp_path):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(odd_texts())}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for batches in (queries.packed_batches(spark, str(tmp_path)), corpus_pipeline.pack_batches(spark, docs, str(tmp_path))):
        assert {r["doc_id"]: r["length"] for r in batches.collect()} == want


def test_later_copies_of_a_passage_go(spark):
    rng = random.Random(9)
    passage = " ".join(prose(rng, 12).replace(".", "") + "." for _ in range(5))
    own = [prose(rng, 30).replace(".", "") + "." for _ in range(3)]
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{passage} {own[2]}"), (3, None), (4, "Yes. No. Yes."), (5, "Yes. No. Yes.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(df).collect()}
    assert got == {1: rows[0][1], 2: own[2], 3: "", 4: rows[3][1], 5: rows[4][1]}
    assert sentence_spans.remove_repeated_spans(df.limit(0)).count() == 0


def test_repeated_passages_go_up_to_their_last_sentence(spark):
    def sentence(name, n):
        return " ".join(f"{name}{i}" for i in range(n)) + "."

    passage = f"{sentence('a', 45)} {sentence('b', 44)}"
    rows = [(1, f"{sentence('c', 9)} {passage} {sentence('d', 9)}"), (2, f"{sentence('e', 9)} {passage} {sentence('f', 9)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(df).collect()}
    assert got == {1: rows[0][1], 2: f"{sentence('e', 9)} {sentence('f', 9)}"}


def test_runs_are_the_shortest_from_each_start_and_to_each_end():
    rng = random.Random(4)
    for _ in range(50):
        sizes = [rng.choice([1, 5, 12, 30, 44, 45, 60]) for _ in range(rng.randint(0, 12))]
        n = len(sizes)
        long_enough = {
            (a, b) for a in range(n) for b in range(a + 1, n + 1)
            if sum(sizes[a:b]) >= 45 or b - a >= 3 and sum(sizes[a:b]) >= 25
        }
        want = {(a, b) for a, b in long_enough if (a, b - 1) not in long_enough or (a + 1, b) not in long_enough}
        got = [(a, b) for _, a, b in sentence_spans.runs(" ".join("w " * (k - 1) + "w." for k in sizes))]
        assert sorted(got) == sorted(want)


def test_licences_by_phrase_and_by_notice(spark, no_docs):
    texts = [
        "Code. Released under the MIT-License; mit license", "Licensed under CC BY-NC 4.0.", "permit license", None, "",
        "This work is licensed under the GNU General Public License, version 3.", "license mit",
    ]
    rows = {r["doc_id"]: tuple(r)[1:-1] for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0] == (8, 2, 4, 6, "mit", "mit")
    assert rows[1] == (7, 0, None, None, "", "cc-by-nc")
    assert rows[2] == (2, 0, None, None, "", "") and rows[3] == rows[4] == (0, 0, None, None, "", "")
    assert rows[5] == (12, 1, 7, 7, "gpl", "gpl") and rows[6][1] == 0
    assert licenses.scan_licenses(no_docs).count() == 0


def test_licences_by_their_own_text_and_in_other_versions(spark):
    texts = {
        "mit": "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated files",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "apache": "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0",
        "gpl": "You may convey verbatim copies of the Program's source code as you receive it, in any medium, provided that",
        "lgpl": "distribute verbatim copies of the Library's complete source code as you receive it, in any medium, provided",
        "mpl": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license",
        "isc": "distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright",
        "": "Permission is hereby granted to use the binary forms of this source.",
    }
    named = [("bsd", "BSD 2-Clause"), ("bsd", "Licensed under the BSD 3-Clause License"), ("cc-by", "CC BY 3.0"), ("cc-by-sa", "CC BY-SA 3.0")]
    rows = [*texts.items(), *named]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(df).collect()}
    assert got == {i: label for i, (label, _) in enumerate(rows)}


def test_sources_with_equal_endings_are_different_features():
    rows = cotraining.page_rows([pa.array(["blog.example.com", "news.example.com"])], np.array([100, 100]))
    first, second = (rows.index[a:b] for a, b in zip(rows.at, rows.at[1:]))
    assert first[0] == second[0] and (first[1:] != second[1:]).all()


def test_classifier_tells_held_out_junk(spark, no_docs):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) + (" awful### stuff$$$" * 6 if i % 3 == 0 else ""), f"s{i % 4}", "en") for i in range(600)]
    df = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(300)], "doc_id long, label int")
    got = cotraining.classify(df, labels)
    assert got.columns == [*df.columns, "score", "kept"] and got.count() == 601
    right = sum(r["kept"] == (r["doc_id"] % 3 != 0) for r in got.filter("doc_id >= 300").collect())
    assert right > 290
    unknown = cotraining.classify(df, labels.filter("label = 1")).select("kept").distinct().collect()
    assert [r["kept"] for r in unknown] == [True]
    assert cotraining.classify(no_docs, labels).count() == 0


def test_views_teach_each_other(spark):
    # Few labels, all of one subject: words of the others are only learnt through their source.
    rng = random.Random(12)
    rows = []
    for i in range(3000):
        good, subject = i % 2, 0 if i < 60 else rng.randint(0, 9)
        marks = " ".join(rng.choice([f"{'fine' if good else 'poor'}{subject}x{j}" for j in range(6)]) for _ in range(4))
        source = f"s{good}{rng.randint(0, 2)}" if i < 2000 else f"new{i}"
        rows.append((i, f"{prose(rng, 20)} {marks}", source, "en"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")

    def right(rounds):
        got = cotraining.classify(df, labels, rounds=rounds).filter("doc_id >= 2000").collect()
        return sum(r["kept"] == bool(r["doc_id"] % 2) for r in got) / len(got)

    alone, together = right(0), right(3)
    assert together > 0.9 and together > alone + 0.2, (alone, together)


def test_stages_keep_any_table_whole(spark, tmp_path):
    rng = random.Random(13)
    texts = [prose(rng, 120) for _ in range(6)]
    passage = prose(rng, 60)
    # Two documents share id 1, two rows are equal, 5 is a near copy of 4, and 6 and 7 share a passage.
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[2]), (3, None), (4, texts[3]), (5, texts[3] + " more"),
            (6, f"{texts[4]} {passage}"), (7, f"{passage} {texts[5]}"), (None, ""), (None, texts[0])]
    own = ["kept", "copy", "score", "row", "key", "first"]
    df = spark.createDataFrame(
        [(i, t, "en", "s", 1, *own) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in own),
    )
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert stage(spark, df.limit(0), str(tmp_path)).count() == 0
        df = stage(spark, df, str(tmp_path)).cache()
        assert df.select(*own).distinct().collect() == [tuple(own)]
        if stage is corpus_pipeline.drop_rejected:
            assert df.count() == len(rows)  # labels of one kind tell nothing apart
        if stage is corpus_pipeline.drop_near_copies:
            left = sorted(((r["doc_id"] or 99, r["text"] or "") for r in df.collect()))
            gone = [(2, texts[2]), (5, texts[3] + " more"), (None, texts[0])]
            want = [r for r in dict.fromkeys(rows) if r not in gone[1:]]
            assert left == sorted((i or 99, t or "") for i, t in want)
    cut = {r["doc_id"]: r for r in df.filter("doc_id > 5").collect()}
    assert all(passage[5:-5] not in r["text"] and r["n_chars"] == len(r["text"]) for r in cut.values())
    assert texts[4][:-3] in cut[6]["text"] and texts[5][3:] in cut[7]["text"]


def test_large_group_of_near_copies_matches_brute_force(spark):
    # Made-up variants that drift away from one text: far ones are only linked through others.
    rng = random.Random(21)
    words, texts = [f"w{i}" for i in range(150)], []
    for i in range(1100):
        if i % 3 == 0:
            words = [*words]
            words[rng.randrange(150)] = f"x{i}"
        texts.append(" ".join(w if rng.random() > 0.005 else f"y{rng.randint(0, 9999)}" for w in words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = [{tuple(t.split()[i : i + 3]) for i in range(148)} for t in texts]
    number = {s: i for i, s in enumerate(set().union(*parts))}
    held = np.zeros((len(parts), len(number)), np.float32)
    for i, part in enumerate(parts):
        held[i, [number[s] for s in part]] = 1
    overlap, size = held @ held.T, held.sum(axis=1)
    linked = 100 * overlap >= 90 * (size[:, None] + size - overlap)
    want = groups_of([(a, b) for a, b in zip(*np.nonzero(linked)) if a < b], range(len(texts)))
    assert 1 < len(set(want.values())) < 700
    got = ngram_join.jaccard_groups(df, k=3, percent=90).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_new_words_of_many_texts_are_merged_side_by_side():
    counter = token_counts.PrefixCounter(vocabulary("byte_bpe_50k.json"))
    # Words are made up for the test.
    texts = ["aaaaaaa éèaé thationing", "x" * 100 + " ----==== thationing", "", "zwei  Leerzeichen\n und\tTab"]
    counter.learn(texts)
    assert {" thationing", " éèaé", " aaaaaaa"} <= set(counter)
    assert all(n == counter.prefixes(piece.encode())[-1] for piece, n in counter.items())
    assert {"thationing", "----===="} <= set(counter.words)
