"""Packing documents of similar length into batches with little padding.

A batch pads its documents to one length, so batches form inside length
buckets. A dynamic programme over the histogram of all lengths chooses the
bucket boundaries with the least padding. Lengths are first rounded up to
multiples that hardware likes (``GRAIN`` tokens, coarser for long documents),
which also bounds the histogram whatever the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAIN = 8
STEPS = 64  # rounded lengths between a power of two and the next
SHARD_ROWS = 4096


def rounded(length: Column) -> Column:
    """The length rounded up to a multiple of ``GRAIN``, or of 1/``STEPS`` of its power of two."""
    whole = F.greatest(length.cast("long"), F.lit(1).cast("long"))
    power = F.floor(F.log2(whole.cast("double")))
    unit = F.greatest(F.lit(GRAIN).cast("double"), F.pow(F.lit(2.0), power) / STEPS)
    return (F.ceil(whole / unit) * unit).cast("long")


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` ranges of the sorted lengths with the least padding."""
    n = len(lengths)
    if n == 0:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    used = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(np.float64)
    cost, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for end in range(1, n + 1):
            # the last bucket holds lengths start..end-1 and pads them to the largest
            padding = lengths[end - 1] * (rows[end] - rows[:end]) - (used[end] - used[:end])
            cut[end] = np.argmin(cost[:end] + padding)
            best[end] = cost[cut[end]] + padding[cut[end]]
        cost = best
        cuts.append(cut)
    ends, at = [], n
    for cut in reversed(cuts):
        ends.append(int(lengths[at - 1]))
        at = int(cut[at])
    return ends[::-1]


def pack(
    df: DataFrame, length: Column, *, key: str = "doc_id", buckets: int = 12, budget: int = 16_384
) -> DataFrame:
    """(key, length, padded_length, batch, place, batch_rows) of every row.

    A batch holds as many rows as fit ``budget`` tokens after padding, at
    least one. Rows of null length count as length 0. Large buckets are dealt
    into shards by the hash of the key, of about ``SHARD_ROWS`` rows, and
    batches form inside a shard, so no task holds a whole bucket; at most one
    batch a shard is not full. ``batch`` names are unique. Rows with equal
    keys all stay, in some order.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(length.cast("long"), F.lit(0)).alias("length"))
    rows = rows.withColumn("rounded", rounded(F.col("length"))).checkpoint()
    histogram = rows.groupBy("rounded").count().orderBy("rounded").collect()  # bounded by the rounding
    lengths = np.array([r["rounded"] for r in histogram], np.int64)
    counts = np.array([r["count"] for r in histogram], np.int64)
    ends = np.array(boundaries(lengths, counts, buckets), np.int64)
    bucket = np.searchsorted(ends, lengths)
    shards = np.ceil(np.bincount(bucket, counts, len(ends)) / SHARD_ROWS).astype(int)
    table = df.sparkSession.createDataFrame(
        [(int(n), int(b), int(ends[b]), int(shards[b])) for n, b in zip(lengths, bucket)],
        "rounded long, bucket int, padded_length long, shards int",
    )
    placed = rows.join(F.broadcast(table), "rounded")
    shard = F.pmod(F.xxhash64("key", "length"), F.col("shards")).cast("int")
    order = Window.partitionBy("bucket", "shard").orderBy("key", "length")
    fits = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_length"))).cast("long")
    numbered = placed.withColumn("shard", shard).withColumn("n", F.row_number().over(order) - 1).withColumn("fits", fits)
    last = F.max("n").over(Window.partitionBy("bucket", "shard"))
    number = F.floor(F.col("n") / F.col("fits"))
    return numbered.withColumn("last", last).select(
        F.col("key").alias(key),
        "length",
        "padded_length",
        F.concat_ws("-", "bucket", "shard", number).alias("batch"),
        (F.col("n") % F.col("fits")).cast("int").alias("place"),
        F.least("fits", F.col("last") + 1 - number * F.col("fits")).cast("int").alias("batch_rows"),
    )


def n_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))
