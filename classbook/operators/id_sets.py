"""Sets of ids as bits, which are small enough to go to every task.

Generated ids have no holes, so 64 neighbouring ones fit in one row of a block
number and a long. Looking up a column of a large table then moves no row of
it, and a table in id order is checked for repeated ids with a few groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_BITS = 6  # a long holds 2**6 ids
SENT_ROWS = 1 << 22  # rows of few numbers that may go to every task: up to 268 million ids without holes


def block(c: str) -> Column:
    return F.shiftright(F.col(c).cast("long"), ID_BITS)


def place(c: str) -> Column:
    return F.col(c).cast("long").bitwiseAND(F.lit((1 << ID_BITS) - 1)).cast("int")


def bits(c: str) -> Column:
    """Aggregate: the ids of a block as bits of a long."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place(c)))


def sent(table: DataFrame) -> DataFrame:
    """A table of few columns that is cheap to read, for joins that send it to every task unless it is too large."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def has_ids(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.LongType, T.IntegerType))


def id_set(df: DataFrame, c: str, *others: str) -> DataFrame:
    """(block, other0, ..., bits) of the ids in a column, for each value of ``others``; none of them is null."""
    groups = [F.col(o).alias(f"other{i}") for i, o in enumerate(others)]
    return df.dropna(subset=[c, *others]).groupBy(block(c).alias("block"), *groups).agg(bits(c).alias("bits"))


def mark_known(df: DataFrame, name: str, ids: DataFrame, c: str, *others: str) -> DataFrame:
    """``df`` with a flag ``name``: whether an :func:`id_set` holds the id in ``c`` with the values of ``others``."""
    same = [block(c) == F.col("block"), *[F.col(o) == F.col(f"other{i}") for i, o in enumerate(others)]]
    found = df.join(sent(ids), same, "left").withColumn(name, F.coalesce(F.getbit("bits", place(c)) == 1, F.lit(False)))
    return found.select(*df.columns, name)


def _groups(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    first, *others = columns
    return [block(first), *map(F.col, others)] if has_ids(df, first) else [F.xxhash64(*columns)]


def crowded_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Groups of values of ``columns``, none null, in which some value may stand on several rows."""
    groups = [g.alias(f"group{i}") for i, g in enumerate(_groups(df, columns))]
    rows = F.count(F.lit(1)).alias("rows")
    if has_ids(df, columns[0]):
        counted = df.groupBy(*groups).agg(rows, bits(columns[0]).alias("bits")).filter(F.col("rows") > F.bit_count("bits"))
    else:
        counted = df.groupBy(*groups).agg(rows).filter("rows > 1")
    return counted.drop("rows", "bits")


def in_groups(df: DataFrame, columns: Sequence[str], crowded: DataFrame) -> DataFrame:
    """The rows of ``df`` that belong to the written groups of :func:`crowded_groups`."""
    same = [g == F.col(f"group{i}") for i, g in enumerate(_groups(df, columns))]
    return df.join(sent(crowded), same, "left_semi")
