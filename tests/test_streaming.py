"""Exactly-once ingest across batches and restarts, on invented landing files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from classbook.schema import INPUT_SCHEMAS
from classbook.sources.tables import read_table
from classbook.streaming.rosters import (
    arrivals_per_day,
    distinct_lines,
    roster_stream,
    staged_lines,
    start_append,
    start_snapshot,
    stream_result_summary,
)
from tests.builders import clean_inputs, ds_row


def land(spark, inputs, folder, name, rows, table="roster_ds"):
    """Drop one Parquet file named ``name``.parquet into ``folder``, as an arriving delivery."""
    scratch = tempfile.mkdtemp(prefix="classbook-land-")
    spark.createDataFrame(rows, INPUT_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(scratch)
    part = next(f for f in os.listdir(scratch) if f.endswith(".parquet"))
    shutil.copy(os.path.join(scratch, part), os.path.join(folder, f"{name}.parquet"))


def run_ingest(spark, landing, manifest_dir, out, ckpt, copy_delay=None):
    ds = roster_stream(spark, os.path.join(landing, "ds"), "DS", file_glob="*.parquet")
    fs = roster_stream(spark, os.path.join(landing, "fs"), "FS", file_glob="*.parquet")
    manifest = read_table(spark, manifest_dir, "roster_manifest")
    q = start_append(staged_lines(distinct_lines(ds, fs, copy_delay), manifest), out, ckpt)
    q.awaitTermination()
    daily = start_snapshot(arrivals_per_day(distinct_lines(
        roster_stream(spark, os.path.join(landing, "ds"), "DS", file_glob="*.parquet"),
        roster_stream(spark, os.path.join(landing, "fs"), "FS", file_glob="*.parquet"),
    )), out + "_daily", ckpt + "_daily")
    daily.awaitTermination()


@pytest.mark.parametrize("copy_delay", [None, "3650 days"])
def test_copies_in_later_batches_and_restarts_count_once(spark, copy_delay):
    root = tempfile.mkdtemp(prefix="classbook-stream-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    inputs = clean_inputs(spark)
    inputs.roster_manifest.write.parquet(os.path.join(root, "manifest", "roster_manifest.parquet"))
    os.makedirs(os.path.join(landing, "fs"))
    land(spark, inputs, os.path.join(landing, "fs"), "none", [], table="roster_fs")
    # Made-up lines; the second batch repeats one line of the first (a captured copy).
    first = [ds_row("grupo_1.csv", i, f"Alumno {i}", f"a{i}@example.org", ["Apto"] * 5) for i in (2, 3)]
    second = [first[1], ds_row("grupo_1.csv", 4, "Alumno 4", "a4@example.org", ["No Apto"] * 5)]
    os.makedirs(os.path.join(landing, "ds"))
    land(spark, inputs, os.path.join(landing, "ds"), "b1", [r[:-1] + (None,) for r in first])
    run_ingest(spark, landing, os.path.join(root, "manifest"), out, ckpt, copy_delay)
    land(spark, inputs, os.path.join(landing, "ds"), "b2", [r[:-1] + (None,) for r in second])
    run_ingest(spark, landing, os.path.join(root, "manifest"), out, ckpt, copy_delay)
    run_ingest(spark, landing, os.path.join(root, "manifest"), out, ckpt, copy_delay)  # restart
    got = sorted((r["line_no"], r["id_promocion"]) for r in spark.read.parquet(out).collect())
    assert got == [(2, 1), (3, 1), (4, 1)]
    assert sum(r["lines"] for r in spark.read.parquet(out + "_daily").collect()) == 3


def test_streamed_totals_count_each_line_once(spark, tmp_path):
    inputs = clean_inputs(spark)
    copied = inputs.replace(roster_ds=inputs.roster_ds.union(inputs.roster_ds.limit(1)))
    for name, df in copied.tables().items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["nombre_proyecto"]: tuple(r)[1:] for r in stream_result_summary(spark, str(tmp_path)).collect()}
    assert got["Proyecto_HLF"] == (3, 2, 1) and got["Proyecto_EDA"] == (3, 0, 3) and got["Proyecto_FullStack"] == (2, 2, 0)
    assert len(got) == 10
