"""From raw documents to training batches, in four stages.

Each stage takes (spark, documents, folder) and returns the documents it keeps,
with the same columns; the last returns their batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbook.llm import cotraining, ngram_join, suffix_dedup
from classbook.llm.queries import token_batches, wanted_labels
from classbook.sources.storage import job_dir


def plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with names that no stage uses itself, and the new name of each column."""
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps.

    Null texts are judged as empty ones. Without labels of both kinds all documents stay.
    """
    labels = wanted_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain, names = plain_names(docs)
    judged = cotraining.classify(
        plain, labels.withColumnRenamed("doc_id", names["doc_id"]),
        key=names["doc_id"], text=names["text"], page=[names["source"], names["lang"]],
    )
    return judged.filter("kept").select(*names.values()).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of similar ones; documents without an id come last.

    Rows that share an id but not their text are documents of their own. Of rows equal in both
    one stays. Null texts and texts without words are similar to nothing.
    """
    plain, names = plain_names(docs)
    key, text = names["doc_id"], names["text"]
    rows = plain.withColumn("row", F.xxhash64(key, text))
    groups = ngram_join.jaccard_groups(rows, key="row", text=text).select("row", "component_id").distinct()
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), "row")
    first = rows.select(key, "row").join(groups, "row").groupBy("component_id").agg(F.min(place).alias("first"))
    copies = Window.partitionBy("row", key).orderBy("row")
    kept = rows.join(first.select("first.row"), "row").withColumn("copy", F.row_number().over(copies)).filter("copy = 1")
    return kept.select(*names.values()).toDF(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings that repeat among them; null texts become empty."""
    plain, names = plain_names(docs)
    text = names["text"]
    carried = [c for c in names.values() if c not in (names["doc_id"], text)]
    left = suffix_dedup.remove_repeated_strings(plain, key=names["doc_id"], text=text, carry=carried)
    left = left.withColumnRenamed("kept", text)
    if "n_chars" in names:
        left = left.withColumn(names["n_chars"], F.char_length(text).cast("long"))
    return left.select(*names.values()).toDF(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training batch of each document."""
    return token_batches(docs)


STAGES = [
    ("quality classifier", drop_rejected),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_strings),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
