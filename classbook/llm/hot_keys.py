"""Looking up keys of which a few may stand on a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 512
SMALL_ROWS = 1 << 20  # rows of a few numbers that are sent to every task


def look_up(rows: DataFrame, table: DataFrame, key: str, *, count: str) -> DataFrame:
    """The rows whose ``key`` is in ``table``, with the other columns of the table.

    The table has one row per key, and in ``count`` how many rows hold it. Keys on
    more than 1/``HOT_KEYS`` of the counted rows are fewer than ``HOT_KEYS``, so
    those are broadcast and their rows stay where they are; only the others are
    shuffled. The table is written once, the rows are read twice.
    """
    table = table.checkpoint()
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = table.filter(F.col(count) > total // HOT_KEYS).drop(count)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(table.drop(count), key)
    return rest.unionByName(rows.join(F.broadcast(hot), key))


def narrow(table: DataFrame) -> DataFrame:
    """A written table of few number columns, marked for broadcast if it has at most ``SMALL_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table
