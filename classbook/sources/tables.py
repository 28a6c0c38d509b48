"""Read the raw input tables with their declared schemas.

Passing the schema to the reader skips schema inference, pins the column
types the model relies on, and still lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.schema import CSV_HEADERS, INPUT_SCHEMAS
from classbook.sources.delimited import read_delimited


class Inputs:
    """The eight raw tables of one roster load, each read on first use.

    Build it from DataFrames (``Inputs(roster_ds=..., ...)``, all eight) or
    from a loader of table names; a query that touches two tables then never
    resolves the other six.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(INPUT_SCHEMAS)
        if unknown:
            raise TypeError(f"unknown input tables {sorted(unknown)}")
        if loader is None and set(frames) != set(INPUT_SCHEMAS):
            raise TypeError(f"missing input tables {sorted(set(INPUT_SCHEMAS) - set(frames))}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> Inputs:
        """The same inputs with some tables swapped."""
        return Inputs(self._loader, **{**self._frames, **frames}) if self._loader else Inputs(
            **{**self._frames, **frames}
        )

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in INPUT_SCHEMAS}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` read with the declared schema of ``name``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The eight input tables of ``folder``, read lazily."""
    return Inputs(lambda name: read_table(spark, folder, name))


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``;``-separated files under ``{folder}/{name}/`` as the input table ``name``.

    ``source_file`` is the name of a line's file, or of its folder where that is
    called ``source_file=<name>``; ``line_no`` is its line, the header being line 1.
    Columns that the files do not have are null.
    """
    header = CSV_HEADERS[name]
    lines = read_delimited(spark, f"{folder.rstrip('/')}/{name}", header)
    parts = F.split("file_path", "/")
    named = F.filter(parts, lambda part: part.startswith("source_file="))
    file = F.coalesce(F.substring_index(F.get(named, F.lit(0)), "source_file=", -1), F.element_at(parts, -1))
    known = {
        "source_file": F.url_decode(file),
        "line_no": F.col("line_in_file") + 1,
        **{c: F.col(c) for c in header},
    }
    return lines.select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in INPUT_SCHEMAS[name].fields]
    )


def read_csv_inputs(spark: SparkSession, csv_folder: str, folder: str) -> Inputs:
    """Rosters and staff from text files, the catalogs and the manifest from ``folder``."""
    return Inputs(
        lambda name: read_csv_table(spark, csv_folder, name) if name in CSV_HEADERS else read_table(spark, folder, name)
    )
