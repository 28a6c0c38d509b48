"""Roster lines as they arrive: exactly-once ingest and running summaries.

Sources are Parquet folders read with each layout's declared schema (a file
with other columns cannot change the stream's schema). Every query

* collapses captured copies with ``dropDuplicates(source_file, line_no)``:
  the key state lives in the checkpoint, so a copy arriving in a later batch,
  or after a restart, is still dropped. No watermark is used because lines
  may arrive arbitrarily late and must still count; the state holds one key
  per line (use the RocksDB state store provider at scale);
* keeps its progress in a checkpoint folder, so a restart neither loses nor
  repeats a line;
* writes either through the exactly-once Parquet file sink (ingest) or, for
  summaries whose full result is small (one row per day, cohort or project),
  by overwriting a result table from each complete-mode batch, which is
  idempotent when a batch is replayed.

The static manifest and project catalog are joined to the stream; the
catalog is fixed-size and broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classbook.plans.model import as_timestamp, clean, grade_columns
from classbook.plans.model_sql import over_model
from classbook.schema import GRADES, INPUT_SCHEMAS
from classbook.sources import storage
from classbook.sources.tables import read_table

LAYOUT_TABLES = {"DS": "roster_ds", "FS": "roster_fs"}


def roster_stream(
    spark: SparkSession, folder: str, layout: str, file_glob: str | None = None
) -> DataFrame:
    """Streaming rows of one roster layout landing in ``folder``."""
    table = LAYOUT_TABLES[layout]
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # The pattern matches the table whether it is one file or a folder of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parquet*")


def distinct_lines(ds: DataFrame, fs: DataFrame, copy_delay: str | None = None) -> DataFrame:
    """Cleaned lines of both layouts, stacked by name, each line once.

    By default the dedup state keeps every line key forever, so a copy is
    dropped however late it comes. When copies are known to arrive within
    ``copy_delay`` of the original (for example ``"2 days"``), a watermark
    on ``received_at`` lets the state forget older keys; lines themselves are
    still never dropped for being late.
    """
    stacked = clean(ds).withColumn("layout", F.lit("DS")).unionByName(
        clean(fs).withColumn("layout", F.lit("FS")), allowMissingColumns=True
    )
    if copy_delay is None:
        return stacked.dropDuplicates(["source_file", "line_no"])
    # Watermarks run on session-zone timestamps; the stored clock reading is kept.
    return (
        stacked.withColumn("__event_time", F.col("received_at").cast("timestamp"))
        .withWatermark("__event_time", copy_delay)
        .dropDuplicatesWithinWatermark(["source_file", "line_no"])
        .drop("__event_time")
    )


def staged_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Staging rows: line key, layout, manifest cohort, cleaned name and email."""
    return lines.join(manifest.select("source_file", "id_promocion"), "source_file", "left").select(
        "source_file", "line_no", "layout", "id_promocion",
        F.col("Nombre").alias("nombre_alumno"), F.col("Email").alias("email_alumno"),
        as_timestamp("received_at"),
    )


def arrivals_per_day(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("received_at").alias("day"), "layout").agg(
        F.count(F.lit(1)).alias("lines")
    )


def students_per_manifest_cohort(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    return (
        lines.join(manifest.select("source_file", "id_promocion"), "source_file", "left")
        .groupBy("id_promocion")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def project_totals(lines: DataFrame, projects: DataFrame) -> DataFrame:
    cols = grade_columns(lines)
    catalog = projects.select("nombre_proyecto")
    cells = (
        lines.select("source_file", "line_no", *cols)
        .unpivot(["source_file", "line_no"], cols, "nombre_proyecto", "cell")
        .filter(F.col("cell").isin(*GRADES))
        .join(catalog, "nombre_proyecto", "left_semi")
    )
    return cells.groupBy("nombre_proyecto").agg(
        F.count(F.lit(1)).alias("total_resultados"),
        F.count_if(F.col("cell") == "Apto").alias("total_aptos"),
        F.count_if(F.col("cell") == "No Apto").alias("total_no_aptos"),
    )


def start_append(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append to a Parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(path)


def start_snapshot(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``path`` equal to the latest complete result of an aggregate stream."""

    def overwrite(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(overwrite)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# --- queries over a data folder --------------------------------------------

def _job(spark: SparkSession, name: str) -> str:
    """A fresh folder, so that a query never returns what an earlier version stored."""
    return storage.job_dir(spark, "streams", name, uuid.uuid4().hex)


def _streams(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_lines(roster_stream(spark, folder, "DS"), roster_stream(spark, folder, "FS"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def roster_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both roster streams into a cleaned staging table, exactly once."""
    job = _job(spark, "roster_stream_ingest")
    manifest = read_table(spark, folder, "roster_manifest")
    _run(start_append(staged_lines(_streams(spark, folder), manifest), f"{job}/table", f"{job}/_checkpoint"))
    return spark.read.parquet(f"{job}/table")


def roster_arrivals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct roster lines received per day and layout, late lines included."""
    job = _job(spark, "roster_arrivals_daily")
    _run(start_snapshot(arrivals_per_day(_streams(spark, folder)), f"{job}/table", f"{job}/_checkpoint"))
    return spark.read.parquet(f"{job}/table")


def stream_students_per_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Running head count per manifest cohort (null cohort included)."""
    job = _job(spark, "stream_students_per_cohort")
    manifest = read_table(spark, folder, "roster_manifest")
    stream = students_per_manifest_cohort(_streams(spark, folder), manifest)
    _run(start_snapshot(stream, f"{job}/table", f"{job}/_checkpoint"))
    return spark.read.parquet(f"{job}/table")


def stream_result_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Running pass and fail totals per project."""
    job = _job(spark, "stream_result_summary")
    projects = read_table(spark, folder, "project_catalog")
    stream = project_totals(_streams(spark, folder), projects)
    _run(start_snapshot(stream, f"{job}/table", f"{job}/_checkpoint"))
    return spark.read.parquet(f"{job}/table")


# --- the final results in SQL, over the model CTEs --------------------------

ROSTER_STREAM_INGEST_SQL = over_model(
    "SELECT source_file, line_no, layout, id_promocion, Nombre AS nombre_alumno, "
    "Email AS email_alumno, received_at FROM keyed"
)
ROSTER_ARRIVALS_DAILY_SQL = over_model(
    "SELECT CAST(received_at AS DATE) AS day, layout, COUNT(*) AS lines FROM lines GROUP BY 1, 2"
)
STREAM_STUDENTS_PER_COHORT_SQL = over_model(
    "SELECT id_promocion, COUNT(*) AS students FROM keyed GROUP BY id_promocion"
)
