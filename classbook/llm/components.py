"""Connected components of links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component): the smallest id reachable from each linked id.

    Ids without a link to another id are left out, as are null ends. Each
    round points every node at the smallest of its neighbours and itself,
    in a scrambled one-to-one order of the ids, and merges nodes into the one
    they point at; the number of nodes left shrinks by a constant factor a
    round whatever the shape of the graph. Only aggregates and equi-joins are
    used, and each round is checkpointed.
    """
    # Written once: nodes and edges both come from it, and it may be costly to find.
    pair = (
        links.select(F.col(left).cast("long").alias("p"), F.col(right).cast("long").alias("q"))
        .filter("p != q")
        .distinct()
        .checkpoint()
    )
    ids = (
        pair.select(F.explode(F.array("p", "q")).alias("id")).distinct().select("id", F.xxhash64("id").alias("node")).checkpoint()
    )
    pair = pair.select(F.xxhash64("p").alias("a"), F.xxhash64("q").alias("b"))
    edges = pair.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")).checkpoint()
        ids = (
            ids.join(target, ids.node == target.a, "left")
            .select("id", F.coalesce("to", "node").alias("node"))
            .checkpoint()
        )
        moved = (
            edges.join(target, "a")
            .select(F.col("to").alias("x"), "b")
            .join(target.select(F.col("a").alias("b"), "to"), "b")
            .select("x", F.col("to").alias("y"))
        )
        edges = (
            moved.filter("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
    smallest = ids.groupBy("node").agg(F.min("id").alias("component"))
    return ids.join(smallest, "node").select("id", "component")

