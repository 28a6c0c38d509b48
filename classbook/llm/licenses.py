"""Licence notices and texts found by position-aligned rare words, in SQL expressions only.

An index holds the words of short licence notices, and of passages that only
one licence has, with their positions. A text
that holds a notice has many of its words at one common offset, so hits are
joined to the index by word and counted by (text, notice, offset). Words weigh
by their rarity among all texts; an alignment must include one of the notice's
rarest words and reach ``MIN_SCORE`` of the notice's weight, and the notice's
key phrase must stand in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Wordings by which texts state a licence, and passages of the licences' own texts and headers: label,
# wording, key phrase. In wordings _ stands for a word that varies; key phrases are regular expressions.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "licensed under the mit license", "mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "hereby granted free of charge to any person obtaining a copy of this software",
    ),
    ("apache", "licensed under the apache license version _ 0", "apache license"),
    (
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at "
        "http www apache org licenses license",
        "apache org licenses license",
    ),
    (
        "apache",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable",
        "each contributor hereby grants to you a perpetual",
    ),
    ("gpl", "this work is licensed under the gnu general public license version _", "general public license"),
    (
        "gpl",
        "verbatim copies of the program s source code as you receive it in any medium provided that you conspicuously",
        "verbatim copies of the program s source code",
    ),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    (
        "lgpl",
        "verbatim copies of the library s complete source code as you receive it in any medium provided that you conspicuously",
        "verbatim copies of the library s complete source code",
    ),
    ("cc-by", "cc by _", "cc by [0-9]+"),
    ("cc-by", "creative commons attribution _", "creative commons attribution (?:[0-9]+|international|license)"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    ("bsd", "bsd _ clause", "bsd (?:[0-9]|two|three) clause"),
    ("bsd", "_ clause bsd", "(?:[0-9]|two|three) clause bsd"),
    ("bsd", "bsd license", "bsd license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    (
        "mpl",
        "each contributor hereby grants you a world wide royalty free non exclusive license",
        "each contributor hereby grants you a world wide",
    ),
    (
        "isc",
        "for any purpose with or without fee is hereby granted provided that the above copyright notice",
        "this software for any purpose with or without fee is hereby granted provided",
    ),
]
# Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Left out of the index: they stand in most texts.
COMMON_WORDS = (
    "_", "a", "above", "and", "any", "are", "as", "at", "by", "each", "for", "in", "is", "it", "no", "not", "of", "or", "s", "that",
    "terms", "the", "this", "to", "under", "use", "with", "without", "work", "you",
)
MIN_SCORE = 0.6
RARE_WORDS = 3
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F&&[^A-Z]]+"


def spaced(text: Column) -> Column:
    """The words of a text with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), BETWEEN_WORDS, " ")), F.lit(" "))


def _spaces(c: Column) -> Column:
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))).cast("long")


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan_licenses(df: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_base, first_word, last_word, base_labels, labels, score) of each whole text.

    ``n_base`` counts the places of the phrases in ``PHRASES``, case ignored in
    A-Z; ``first_word`` and ``last_word`` are the smallest and largest word
    numbers where one starts, else null. ``labels`` adds the notices found.
    ``score`` is the best notice's share of aligned weight. Null texts count as
    empty; rows with equal keys and the null key are each scanned by themselves.
    """
    spark: SparkSession = df.sparkSession
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "notice int, label string, wording string, phrase string")
    index = notices.select("notice", F.posexplode(F.split("wording", " ")).alias("place", "word"))
    index = index.filter(~F.col("word").isin(*COMMON_WORDS))
    vocabulary = sorted({w for _, wording, _ in NOTICES for w in wording.split()} - set(COMMON_WORDS))

    any_phrase = rf"(?i) (?:{'|'.join(PHRASES)})(?= )"
    has_notice = rf"(?i) (?:{'|'.join(phrase for _, _, phrase in NOTICES)}) "
    listed = F.split(F.lower("words"), " ")
    hits = F.filter(
        F.transform(listed, lambda w, i: F.struct((i - 1).cast("long").alias("at"), w.alias("word"))),
        lambda x: x["word"].isin(vocabulary),
    )
    base = (
        df.select(F.col(key).alias("key"), spaced(F.col(text).cast("string")).alias("words"))
        .withColumn("n_base", F.regexp_count("words", F.lit(any_phrase)).cast("long"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "key",
            F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
            "n_base",
            F.when(
                F.col("n_base") > 0, _spaces(F.regexp_extract("words", rf"(?s)^(.*?){any_phrase}", 1))
            ).alias("first_word"),
            F.when(
                F.col("n_base") > 0, _spaces(F.regexp_extract("words", rf"(?s)^(.*){any_phrase}", 1))
            ).alias("last_word"),
            F.filter(
                F.array(*[F.when(F.col("words").rlike(f"(?i) {p} "), F.lit(label)) for p, label in PHRASES.items()]),
                lambda x: x.isNotNull(),
            ).alias("base"),
            F.when(F.col("words").rlike(rf"(?i) (?:{'|'.join(vocabulary)}) "), hits).alias("hits"),
            F.when(
                F.col("words").rlike(has_notice),
                F.array(*[F.col("words").rlike(f"(?i) {phrase} ") for _, _, phrase in NOTICES]),
            ).alias("phrases"),
        )
        .checkpoint()
    )

    found = base.filter("hits is not null").select("row", "phrases", F.explode("hits").alias("hit"))
    found = found.select("row", "phrases", F.col("hit.at").alias("at"), F.col("hit.word").alias("word"))
    # Rarity among all texts. One row a vocabulary word, so these tables stay small.
    texts_with = found.groupBy("word").agg(F.count_distinct("row").alias("n"))
    total = base.agg(F.count(F.lit(1)).alias("total"))
    weights = texts_with.join(F.broadcast(total)).select("word", F.log(1 + F.col("total") / F.col("n")).alias("weight"))
    weighted = index.join(weights, "word", "left").fillna({"weight": 1.0})
    ranked = weighted.groupBy("notice").agg(
        F.sum("weight").alias("full"),
        F.slice(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False), 1, RARE_WORDS)["word"].alias("rare"),
    )
    postings = weighted.join(ranked, "notice").select(
        "notice", "place", "word", "weight", "full", F.array_contains("rare", F.col("word")).alias("is_rare")
    )
    aligned = (
        found.filter("phrases is not null")
        .join(F.broadcast(postings), "word")
        .filter(F.expr("phrases[notice]"))
        .groupBy("row", "notice", (F.col("at") - F.col("place")).alias("offset"))
        .agg((F.sum("weight") / F.first("full")).alias("score"), F.max("is_rare").alias("is_rare"))
        .filter(F.col("is_rare") & (F.col("score") >= MIN_SCORE))
    )
    best = (
        aligned.join(F.broadcast(notices), "notice")
        .groupBy("row")
        .agg(F.collect_set("label").alias("more"), F.least(F.max("score"), F.lit(1.0)).alias("score"))
    )
    return base.join(best, "row", "left").select(
        F.col("key").alias(key),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        _listed(F.col("base")).alias("base_labels"),
        _listed(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
