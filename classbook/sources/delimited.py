"""Delimited text files with a header: one read per header layout, line order kept.

Quoted cells may hold line breaks, and still a large file is read by many tasks. Spark
splits files at every line break, also at one inside a cell. Counting quotes tells them
apart: a line break ends a record where the number of quotes before it in the file is
even. Each split counts its own quotes, and how many records end in it if it starts
outside or inside a cell; running sums over these few numbers then say how each
split starts and which record comes first. Records keep their place in the file, and only
those that hold line breaks are put together from several lines.

Reading is by header: every column is text, the header of each file must carry exactly
the expected names, and cells equal to an NA token read as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbook.functions.text import null_read


# How many tasks list folders at most.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The lines of text files, listed by a few tasks for each core.

    By default Spark starts a task for each folder, up to 10,000, and starting
    them takes far longer than listing folders of one small file.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_records(spark: SparkSession, paths: str | Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """(*carry, file_path, record, text) of each record of quoted text files, from 0 in each file.

    Empty lines between records are left out. Fails on a file whose last quote is not closed.
    """
    lines = read_lines(spark, paths).select(
        *carry,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    in_split = Window.partitionBy("file_path", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"')))
    filled = ~F.col("text").isin("", "\r")
    counted = lines.withColumn("odd", F.sum(quotes).over(in_split) % 2 == 1)
    # Records that end up to each line, if the split starts outside and inside a cell.
    counted = counted.withColumns(
        {
            "ends_outside": F.count(F.when(~F.col("odd") & filled, 1)).over(in_split),
            "ends_inside": F.count(F.when(F.col("odd") & filled, 1)).over(in_split),
        }
    )
    # The same columns as below, so that both read the files once.
    splits = counted.groupBy(*carry, "file_path", "split").agg(
        F.max_by("odd", "place").cast("int").alias("odd"), F.max("ends_outside").alias("outside"), F.max("ends_inside").alias("inside")
    )
    in_file = Window.partitionBy("file_path").orderBy("split")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("starts_inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1)
    splits = splits.withColumn("ends", F.when(F.col("starts_inside"), F.col("inside")).otherwise(F.col("outside")))
    splits = splits.select(
        "file_path",
        "split",
        "starts_inside",
        F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("first"),
        (F.sum("odd").over(Window.partitionBy("file_path")) % 2 == 1).alias("unclosed"),
    )
    unclosed = F.when(F.col("unclosed"), F.raise_error(F.concat(F.lit("a quote is never closed in "), "file_path")))
    placed = counted.join(splits, ["file_path", "split"]).withColumn("inside", F.coalesce(unclosed.cast("boolean"), F.col("odd") != F.col("starts_inside")))
    ends = F.when(F.col("starts_inside"), F.col("ends_inside")).otherwise(F.col("ends_outside"))
    is_end = ~F.col("inside") & filled
    placed = placed.withColumn("record", F.col("first") + ends - is_end.cast("long")).withColumn("is_end", is_end)
    # A record of several lines starts with one that leaves a cell open.
    own = Window.partitionBy("file_path", "split").orderBy("place")
    opened = F.coalesce(F.lag("inside").over(own), F.col("starts_inside"))
    placed = placed.withColumn("opened", opened).filter(F.col("opened") | F.col("inside") | filled)
    whole = placed.filter(~F.col("opened") & ~F.col("inside")).select(*carry, "file_path", "record", "text")
    parts = placed.filter(F.col("opened") | F.col("inside")).groupBy(*carry, "file_path", "record")
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("split", "place", "text"))).alias("lines"))
    return whole.unionByName(
        joined.select(*carry, "file_path", "record", F.array_join(F.col("lines.text"), "\n").alias("text"))
    )


def cells(text: Column, columns: Sequence[str], sep: str) -> Column:
    """The cells of a record as a struct; fails on more or fewer cells."""
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true"}
    return F.from_csv(text, ", ".join(f"`{c}` string" for c in columns), options)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    sep: str = ";",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Text cells of ``columns`` plus ``file_path`` and ``line_in_file`` (1 = first data line).

    Fails on a file whose header differs from ``columns`` and on a line with
    more or fewer cells, so no cell is lost. A doubled quote inside a quoted
    cell reads as one quote; surrounding spaces are kept. Quoted cells may hold
    separators and line breaks.
    ``carry`` names partition columns (from ``name=value`` folders) to keep.
    """
    records = read_records(spark, paths, carry)
    text = F.regexp_replace("text", "\\r\\z", "")
    text = F.when(F.col("record") == 0, F.ltrim(text, F.lit("\uFEFF"))).otherwise(text)  # without a byte order mark
    parsed = records.withColumn("cells", cells(text, columns, sep))
    header = F.struct(*[F.lit(c).alias(c) for c in columns])
    foreign = F.raise_error(F.concat(F.lit("unexpected header in "), "file_path")).cast("boolean")
    is_data = F.when(F.col("record") > 0, True).when(F.col("cells") == header, False).otherwise(foreign)
    return parsed.filter(is_data).select(
        *carry,
        "file_path",
        F.col("record").alias("line_in_file"),
        *[null_read(F.col("cells")[c]).alias(c) for c in columns],
    )


def read_layouts(
    spark: SparkSession,
    layouts: dict[str, tuple[str | Sequence[str], Sequence[str]]],
    sep: str = ";",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read each layout (name -> (paths, header)) by its own header; stack by name.

    A column missing from a layout is null on its rows; ``layout`` names the
    header each row was read with.
    """
    frames = [
        read_delimited(spark, paths, header, sep, carry).withColumn("layout", F.lit(name))
        for name, (paths, header) in layouts.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
