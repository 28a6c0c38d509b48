"""Gap-free ids equal a brute-force numbering under any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from classbook.operators.keys import block_of, dense_ids, nulls_last_bucket


def rows(n=500, seed=7):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        cohort = rnd.choice([None, 1, 2, 3, 10**12])
        out.append((cohort, f"f{rnd.randint(0, 9)}.csv", rnd.randint(2, 300_000)))
    return list({(c, f, ln): None for c, f, ln in out})


def order_key(r):
    return (r[0] is None, r[0] or 0, r[1], r[2])


def expected(data):
    return {r: i for i, r in enumerate(sorted(data, key=order_key), start=1)}


@pytest.mark.parametrize("parts", [1, 7])
def test_dense_ids_match_global_order(spark, parts):
    data = rows()
    df = spark.createDataFrame(data, "c bigint, f string, l bigint").repartition(parts)
    got = dense_ids(
        df, "id", ["c", "f", "l"],
        [*nulls_last_bucket("c"), F.col("f"), block_of("l", span=1000)],
    ).collect()
    want = expected(data)
    assert sorted(r["id"] for r in got) == list(range(1, len(data) + 1))
    assert all(want[(r["c"], r["f"], r["l"])] == r["id"] for r in got)


def test_copies_collapse_to_one_row_with_one_id(spark):
    data = rows(200)
    copies = data + data[:50]
    df = spark.createDataFrame(copies, "c bigint, f string, l bigint").repartition(5)
    got = dense_ids(
        df, "id", ["c", "f", "l"], [*nulls_last_bucket("c"), F.col("f")], collapse_copies=True
    ).collect()
    assert len(got) == len(data)
    want = expected(data)
    assert all(want[(r["c"], r["f"], r["l"])] == r["id"] for r in got)


def test_numbering_restarts_per_group(spark):
    data = [("a", i) for i in range(1, 40)] + [("b", i) for i in range(5, 20)]
    df = spark.createDataFrame(data, "g string, p bigint").repartition(3)
    got = dense_ids(df, "n", ["p"], [block_of("p", span=8)], restart_by=["g"]).collect()
    for r in got:
        first = 1 if r["g"] == "a" else 5
        assert r["n"] == r["p"] - first + 1


def test_a_table_ahead_leads_the_order_and_adds_its_columns(spark):
    lines = spark.createDataFrame([("a", 2), ("a", 1), ("b", 1), ("b", 1), ("c", 1)], "f string, l long")
    cohorts = spark.createDataFrame([("a", 9), ("b", 4)], "f string, c long")
    got = dense_ids(lines, "id", ["f", "l"], [F.col("f"), block_of("l")], collapse_copies=True, ahead=cohorts)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "b", 1, 4), (2, "a", 1, 9), (3, "a", 2, 9), (4, "c", 1, None)]


def test_no_task_sums_all_of_many_buckets(spark):
    rows = spark.range(0, 3000, 3).select(F.col("id").alias("line"))
    buckets = [block_of("line", 100), F.col("line")]
    ids = dense_ids(rows, "n", order_by=["line"], bucket_by=buckets, many_buckets=True)
    assert {r["line"]: r["n"] for r in ids.collect()} == {3 * i: i + 1 for i in range(1000)}


def test_copies_and_null_keys_are_counted_once_for_the_bucket_sizes(spark):
    # Files and lines are made up for the test.
    rows = [("a", 1), ("a", 1), ("a", 70), ("a", None), ("a", None), ("b", 2), ("b", 2), ("c", 5)]
    df = spark.createDataFrame(rows, "file string, line long").repartition(4)
    numbered = dense_ids(df, "id", ["file", "line"], [F.col("file")], collapse_copies=True)
    assert sorted((r["id"], r["file"], r["line"]) for r in numbered.collect()) == [
        (1, "a", 1), (2, "a", 70), (3, "a", None), (4, "b", 2), (5, "c", 5)
    ]
    assert numbered._jdf.queryExecution().optimizedPlan().toString().count("dense_rank") == 1
