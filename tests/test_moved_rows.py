"""Jobs over large rosters move and read their lines once, on invented rows."""

from __future__ import annotations

import os

import pytest
from classbook.plans import predict
from classbook.plans.model import RosterModel
from classbook.sources import storage
from classbook.sources.delimited import read_delimited
from tests.builders import clean_inputs, ds_row, make_inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {n: spark.conf.get(n) for n in names}
    for n, value in names.items():
        spark.conf.set(n, value)
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_roster_lines_move_once_with_a_large_manifest(spark, large_tables):
    moves = [line for line in plan(RosterModel(clean_inputs(spark)).alumnos).splitlines() if "Exchange hashpartitioning(source_file" in line]
    assert not [m for m in moves if "__bucket" not in m and "id_promocion" not in m]


def test_prediction_fits_on_examples_written_once(spark):
    grades = [["Apto"] * 5, ["No Apto"] * 5, ["Apto"] * 4 + ["No Apto"], ["No Apto"] * 4 + ["Apto"]]
    ds = [ds_row("grupo_1.csv", i + 2, f"Ana {i}", f"ana{i}@example.org", grades[i // 2 % 4]) for i in range(16)]
    fs = [(*r[:-2], r[-1]) for r in ds]
    model = RosterModel(make_inputs(spark, ds, [("grupo_3.csv", *r[1:]) for r in fs], []))
    scored = predict.predict_last_project_of(model)
    assert scored.count() == 16
    assert scored.inputFiles() and all("/materialized/" in f for f in scored.inputFiles())


def test_a_second_attempt_goes_on_from_the_written_lines(spark):
    work = storage.job_dir(spark, "test_attempts", os.urandom(8).hex())
    first, second = (RosterModel(clean_inputs(spark), materialize=True, work=work) for _ in range(2))
    assert first.roster_lines.inputFiles() == second.roster_lines.inputFiles()
    assert second.alumnos.count() == 5


def test_files_with_a_carried_column_are_read_once(spark, large_tables, tmp_path):
    os.mkdir(tmp_path / "source_file=a")
    (tmp_path / "source_file=a" / "lines.csv").write_text("Nombre\nAna\n")
    read = read_delimited(spark, str(tmp_path), ["Nombre"], carry=("source_file",))
    assert [r["Nombre"] for r in read.collect()] == ["Ana"]
    assert plan(read).count("FileScan text") == 1
