"""Pairs of embeddings with a cosine over a threshold, by pruned tile comparison.

Vectors are rotated to the principal axes of all vectors, so that the leading
coordinates hold most of every product. They are cut into tiles along the
first axis; tiles further apart than linked vectors can be never meet. Two
tiles compare their leading coordinates first; what the others can add is at
most the product of their norms, and pairs that cannot reach the threshold any
more are dropped before the next coordinates are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.components import components

MIN_COSINE = 0.95
STAGES = (12, 28)  # leading coordinates after which pairs are dropped
TILE_ROWS = (1024, 8192)
TILES = 12
STRIP_ROWS = 512


def matrix(column: pa.Array) -> np.ndarray:
    """The equally long lists as rows of double numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with a product of at least ``least``."""
    left, right = a @ axes, b @ axes
    stages = [s for s in STAGES if s < a.shape[1]]
    rest = [[np.sqrt((x[:, s:] ** 2).sum(axis=1)) for s in stages] for x in (left, right)]
    found = []
    for start in range(0, len(a), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        if stages:
            reach = left[strip, : stages[0]] @ right[:, : stages[0]].T
            i, j = np.nonzero(reach + np.outer(rest[0][0][strip], rest[1][0]) >= least - 1e-9)
            i += start
            total = reach[i - start, j]
            for k in range(1, len(stages)):
                total = total + np.einsum("ij,ij->i", left[i, stages[k - 1] : stages[k]], right[j, stages[k - 1] : stages[k]])
                open_pairs = total + rest[0][k][i] * rest[1][k][j] >= least - 1e-9
                i, j, total = i[open_pairs], j[open_pairs], total[open_pairs]
        else:
            i, j = np.nonzero(left[strip] @ right.T >= least - 1e-9)
            i += start
        for at in range(0, len(i), 1 << 18):
            x, y = i[at : at + (1 << 18)], j[at : at + (1 << 18)]
            linked = np.einsum("ij,ij->i", a[x], b[y]) >= least
            found.append((x[linked], y[linked]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, one node of its component under the links i-j."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def link_embeddings(
    df: DataFrame, *, key: str = "vec_id", vector: str = "embedding", least: float = MIN_COSINE
) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    ``n_links`` counts the other rows with a cosine of at least ``least`` in
    double precision, equal vectors included; ``component_id`` is the smallest
    key reachable by links; ``kept`` marks the row that has it. Null, empty and
    zero vectors and those with a null or non-finite component link with
    nothing, as do vectors of different length. Keys are expected to be unique
    long numbers; rows of null key are returned without links.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).withColumn(
        "usable",
        F.coalesce(
            F.col("id").isNotNull()
            & F.exists("v", lambda x: x != 0)
            & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
            F.lit(False),
        ),
    )
    marked = rows.filter("usable").select("id", F.xxhash64("v").alias("h"), F.hash("v").alias("g"), "v")
    # Equal vectors are compared once.
    distinct = marked.groupBy("h", "g").agg(F.min("id").alias("id"), F.count("id").alias("copies"), F.first("v").alias("v"))
    distinct = distinct.withColumn("size", F.size("v")).checkpoint()

    axes = _axes(distinct)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            lead = np.zeros(len(batch))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                lead[own] = unit(matrix(batch.column("v").take(pa.array(own)))) @ axes[size][:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), pa.array(lead)], names=["id", "size", "lead"])

    leads = distinct.select("id", "size", "v").mapInArrow(project, "id long, size int, lead double").checkpoint()
    n = leads.count()
    tile_rows = min(max(n // TILES, TILE_ROWS[0]), TILE_ROWS[1])
    shares = [i * tile_rows / n for i in range(1, -(-n // tile_rows))]
    cuts = leads.stat.approxQuantile("lead", shares, 0.002) if shares else []
    edges = np.array([-2.0, *sorted(set(cuts)), 2.0])
    # Unit vectors with this cosine differ by at most this much on any axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    tiles = [
        (t, int(np.searchsorted(edges[1:], edges[t] - reach)), int(np.searchsorted(edges[:-1], edges[t + 1] + reach, "right")) - 1)
        for t in range(len(edges) - 1)
    ]
    table = spark.createDataFrame(tiles, "tile int, low int, high int")
    edge_list = F.array(*[F.lit(float(e)) for e in edges[1:-1]]) if len(edges) > 2 else F.array().cast("array<double>")
    tile = F.size(F.filter(edge_list, lambda e: e <= F.col("lead")))
    dealt = (
        distinct.join(leads.select("id", tile.alias("tile")), "id")
        .join(F.broadcast(table), "tile")
        .select("id", "copies", "size", "v", "tile", F.explode(F.sequence("low", "high")).alias("other"))
        .select("id", "copies", "v", "tile", "size", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("id")
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        vectors = unit(matrix(group["v"].combine_chunks()))
        tile, first = group["tile"].to_numpy(), group["a"][0].as_py()
        left = np.flatnonzero(tile == first)
        right = left if group["b"][0].as_py() == first else np.flatnonzero(tile != first)
        i, j = close_pairs(vectors[left], vectors[right], axes[vectors.shape[1]], least) if len(right) else (left[:0], left[:0])
        i, j = left[i], right[j]
        if right is left:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        linked = np.flatnonzero(links)
        return pa.table(
            {"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[roots(i, j, len(ids))[linked]]}
        )

    found = dealt.groupBy("a", "b", "size").applyInArrow(compare, "id long, links long, root long").checkpoint()
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found, "id", "root").withColumnRenamed("id", "member")
    classes = (
        distinct.select("h", "g", "id", "copies")
        .join(totals, "id", "left")
        .join(groups, F.col("id") == F.col("member"), "left")
        .select(
            "h",
            "g",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    own = marked.select("id", "h", "g").join(classes, ["h", "g"]).select("id", "n_links", "component_id")
    alone = rows.filter("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return own.union(alone).select(
        F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def _axes(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes (columns, leading first) of the unit vectors of each length."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = unit(matrix(batch.column("v").take(pa.array(np.flatnonzero(sizes == size)))))
                sums[size] = sums.get(size, 0) + own.T @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))],
            names=["size", "m"],
        )

    parts = distinct.select("size", "v").mapInArrow(moments, "size int, m array<double>")
    summed = parts.select("size", F.posexplode("m").alias("at", "x")).groupBy("size", "at").agg(F.sum("x").alias("x"))
    out = {}
    for row in summed.groupBy("size").agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("m")).collect():
        _, axes = np.linalg.eigh(np.array(row["m"]).reshape(row["size"], -1))
        out[row["size"]] = axes[:, ::-1].copy()
    return out
