"""Each corpus operator applied to its whole table, with production parameters.

Every function takes (spark, folder) and reads ``<table>.parquet`` from the
folder. Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.llm import (
    cotraining,
    embedding_links,
    language_model,
    lexical_search,
    licenses,
    merge_dropout,
    minhash,
    ngram_join,
    packing,
    sentence_spans,
    suffix_dedup,
    token_counts,
)

SEQUENCE_TOKENS = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that repeat."""
    return suffix_dedup.remove_repeated_strings(_table(spark, folder, "documents")).drop("kept")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return embedding_links.link_embeddings(_table(spark, folder, "embeddings"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds one training sequence."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def token_batches(docs: DataFrame) -> DataFrame:
    """The training batch of each document, with lengths in tokens."""
    return packing.pack(token_counts.count_tokens(docs, _vocabulary("byte_bpe_50k.json")), F.col("n_tokens"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of each document of the folder."""
    return token_batches(_table(spark, folder, "documents"))


def dropout_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One seeded dropout segmentation of each document."""
    return merge_dropout.encode_texts(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"), seed=1)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return ngram_join.jaccard_groups(_table(spark, folder, "documents"), k=3, percent=90)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents, found by fingerprint bands."""
    return minhash.near_copies(_table(spark, folder, "documents"))


def clean_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages that an earlier document holds."""
    return sentence_spans.remove_repeated_spans(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or states."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def wanted_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, label): 1 for good documents that are not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is worth training on, and the verdict."""
    labels = wanted_labels(_table(spark, folder, "labels"))
    return cotraining.classify(_table(spark, folder, "documents"), labels).select("doc_id", "score", "kept")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
