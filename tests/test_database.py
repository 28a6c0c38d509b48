"""One-transaction JDBC loads into an embedded in-memory database (private to this JVM)."""

from __future__ import annotations

import uuid

from classbook.plans.database import load_model_jdbc
from classbook.plans.model import RosterModel
from tests.builders import clean_inputs, ds_row, make_inputs, staff_row

DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def embedded_url(name):
    return f"jdbc:derby:memory:{name};create=true"


def rows(df):
    return [(r["table_name"], r["rows_built"], r["rows_in_database"], r["loaded"]) for r in df.collect()]


def test_valid_model_loads_once(spark):
    url = embedded_url(f"t{uuid.uuid4().hex}")
    model = RosterModel(clean_inputs(spark))
    first = rows(load_model_jdbc(spark, model, url, DERBY_DRIVER, run_id="r1"))
    assert all(loaded and built == stored for _, built, stored, loaded in first)
    again = rows(load_model_jdbc(spark, model, url, DERBY_DRIVER, run_id="r1"))
    assert again == first


def test_invalid_model_rolls_back_every_table(spark):
    url = embedded_url(f"t{uuid.uuid4().hex}")
    # Made-up rows: one staff line has no role, which the database refuses.
    staff = [staff_row("equipo.csv", 2, "Profe", None, "DS", "Septiembre", "Online")]
    ds = [ds_row("grupo_1.csv", 2, "Ana", "ana@example.org", ["Apto"] * 5)]
    got = load_model_jdbc(spark, RosterModel(make_inputs(spark, ds, [], staff)), url, DERBY_DRIVER, "bad")
    out = got.collect()
    assert all(not r["loaded"] and r["rows_in_database"] == 0 for r in out)
    assert "NULL" in out[0]["error"].upper()


def test_overlong_text_is_refused_not_cut(spark):
    url = embedded_url(f"t{uuid.uuid4().hex}")
    # Made-up row: the name is longer than the column.
    ds = [ds_row("grupo_1.csv", 2, "A" * 150, "ana@example.org", ["Apto"] * 5)]
    staff = [staff_row("equipo.csv", 2, "Profe", "LI", "DS", "Septiembre", "Online")]
    out = load_model_jdbc(spark, RosterModel(make_inputs(spark, ds, [], staff)), url, DERBY_DRIVER, "long").collect()
    assert all(not r["loaded"] and r["rows_in_database"] == 0 for r in out)
