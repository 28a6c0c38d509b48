"""Stacking frames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame], by_name: bool = False) -> DataFrame:
    """Stack frames keeping every row (SQL ``UNION ALL``), by position or by column name.

    Catalyst flattens the chain into one ``Union`` node, so the branches run
    as parallel parts of one job.
    """
    if not frames:
        raise ValueError("nothing to stack")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), frames)
    return reduce(lambda a, b: a.unionAll(b), frames)
