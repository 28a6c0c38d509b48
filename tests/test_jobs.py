"""The command-line jobs, run in-process."""

from __future__ import annotations

import os
import tempfile

from classbook.jobs import run


def write_inputs(spark, inputs) -> str:
    folder = tempfile.mkdtemp(prefix="classbook-inputs-")
    for name, df in inputs.tables().items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_report_jobs_write_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="classbook-out-")
    assert run(spark, ["reports", "--input", small_dir, "--out", out]) == 0
    assert spark.read.parquet(os.path.join(out, "conteo_tablas")).count() == 8
    assert run(spark, ["checks", "--input", small_dir, "--out", os.path.join(out, "checks")]) == 0
    assert spark.read.parquet(os.path.join(out, "checks")).count() > 0
