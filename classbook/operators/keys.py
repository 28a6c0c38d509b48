"""Gap-free surrogate keys without a single-partition sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task, and ``monotonically_increasing_id`` leaves gaps. ``dense_ids``
numbers rows 1..N in a total order with two small steps instead:

1. Rows are hash-partitioned by *bucket* columns: a coarse, order-preserving,
   deterministic function of the sort key (for example cohort, file and a
   block of line numbers). Each bucket is numbered locally with a window that
   is partitioned by the bucket, so the work spreads over all tasks and a hot
   cohort or file is split into many buckets.
2. The per-bucket sizes (one row per bucket) get a running sum in bucket order,
   which is each bucket's offset. The offsets join back on the bucket columns;
   the large side is already partitioned by them, so that join never moves the
   large side again, and adaptive execution broadcasts the offsets when their
   measured size allows it.

Because buckets are computed from the data alone, any partitioning of the
input and any re-execution after a lost executor give the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classbook.operators.id_sets import bits, block, has_ids

# Rows per bucket along a numeric position column (such as a line number).
# It bounds the size of one window partition, whatever the skew of the data.
BUCKET_SPAN = 1 << 16


def block_of(c: Column | str, span: int = BUCKET_SPAN) -> Column:
    """Order-preserving block number of a non-negative integer position."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(span)).cast("long")


def nulls_last_bucket(c: Column | str) -> list[Column]:
    """Two non-null bucket columns that sort a nullable long with nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), F.coalesce(c, F.lit(0).cast("long"))]


def dense_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    bucket_by: Sequence[Column],
    *,
    collapse_copies: bool = False,
    restart_by: Sequence[str] = (),
    first: int = 1,
    ahead: DataFrame | None = None,
    many_buckets: bool = False,
) -> DataFrame:
    """Prepend ``id_col`` numbering rows ``first..`` without gaps in ``order_by`` order.

    ``order_by`` columns sort ascending with nulls last and must identify a
    row (or, with ``collapse_copies``, a group of identical copies, of which
    one row is kept). ``bucket_by`` must be non-null expressions whose
    ascending order agrees with ``order_by``: a row that sorts earlier never
    lands in a later bucket. ``restart_by`` columns start a new numbering per
    group (for example per file).

    ``ahead`` holds distinct rows that the numbering sorts by first, nulls last, such as
    the cohort of each file. Its first column matches the first of ``bucket_by``, its other
    columns are added to the rows (null where nothing matches). It meets the buckets, not
    the rows, so the rows move once however large it is.

    With ``many_buckets``, the running sum of the sizes is made for each value of the first of
    ``bucket_by`` on its own, and one task only sees the totals of those values.
    """
    bnames = [f"__bucket{i}" for i in range(len(bucket_by))]
    part_cols = [*restart_by, *bnames]
    with_buckets = df.withColumns(dict(zip(bnames, bucket_by)))
    local = Window.partitionBy(*part_cols).orderBy(
        *[F.col(c).asc_nulls_last() for c in order_by]
    )
    if collapse_copies:
        # Copies tie on the sort key: dense_rank numbers distinct keys, and the
        # first row of each tie (row_number == rank) is the one kept.
        ranked = with_buckets.withColumns(
            {
                "__pos": F.dense_rank().over(local),
                "__keep": F.row_number().over(local) == F.rank().over(local),
            }
        ).filter(F.col("__keep")).drop("__keep")
    else:
        ranked = with_buckets.withColumn("__pos", F.row_number().over(local))

    # Bucket sizes: a partial count of the input, so each task sends one row per bucket.
    # Copies count once: the last key column then travels as bits, 64 neighbouring values to a row.
    *keys, last = order_by
    if not collapse_copies:
        sizes = with_buckets.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("__size"))
    elif has_ids(df, last):
        held = with_buckets.groupBy(*part_cols, *keys, block(last).alias("__block")).agg(bits(last).alias("__bits"))
        # Null keys have no bits and are one key.
        sizes = held.groupBy(*part_cols).agg(F.sum(F.coalesce(F.bit_count("__bits"), F.lit(1))).alias("__size"))
    else:
        sizes = ranked.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("__size"))
    added = []
    if ahead is not None:
        match, *added = ahead.columns
        sizes = sizes.join(ahead.withColumnRenamed(match, bnames[0]), bnames[0], "left")
    running = (
        Window.partitionBy(*restart_by, *bnames[:1] * many_buckets)
        .orderBy(*[F.col(c).asc_nulls_last() for c in added], *[F.col(b).asc() for b in bnames])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        *part_cols,
        *added,
        F.coalesce(F.sum("__size").over(running), F.lit(0)).alias("__base"),
    )
    if many_buckets:
        groups = [*restart_by, bnames[0]]
        earlier = Window.partitionBy(*restart_by).orderBy(bnames[0]).rowsBetween(Window.unboundedPreceding, -1)
        totals = sizes.groupBy(*groups).agg(F.sum("__size").alias("__total"))
        starts = totals.select(*groups, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"))
        offsets = offsets.join(starts, groups).withColumn("__base", F.col("__base") + F.col("__start")).drop("__start")
    numbered = ranked.join(offsets, on=part_cols, how="inner")
    out_cols = [c for c in df.columns if c != id_col]
    return numbered.select(
        (F.col("__base") + F.col("__pos") + F.lit(first - 1)).cast("long").alias(id_col),
        *out_cols,
        *added,
    )
