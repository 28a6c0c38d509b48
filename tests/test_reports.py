"""Reports on invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from classbook.plans import analytics
from classbook.plans.model import RosterModel
from tests.builders import MANIFEST, clean_inputs, ds_row, fs_row, make_inputs, staff_row


@pytest.fixture(scope="module")
def model(spark):
    return RosterModel(clean_inputs(spark))


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


@pytest.mark.parametrize(
    "report", [ analytics.pass_rate_by_cohort_of]
)
def test_totals_read_each_roster_once_and_number_nothing(spark, small_dir, report):
    plan = report(RosterModel.from_folder(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    assert plan.count("Union") == 1


@pytest.fixture(scope="module")
def drifting(spark):
    """A load of invented people where the lines of two files belong to odd cohorts."""
    ds = [
        ds_row("grupo_1.csv", 2, "Ana", "ana@example.org", ["Apto", None, "No Apto", None, None]),  # 1
        ds_row("grupo_4.csv", 2, "Bea", "bea@example.org", ["No Apto", None, None, None, "Apto"]),  # 3, in a cohort of FS
        ds_row("grupo_9.csv", 2, "Carla", "carla@example.org", ["Apto"] * 5),  # 4, in no cohort
    ]
    fs = [fs_row("grupo_3.csv", 2, "Dani", "dani@example.org", [None, "Apto", "pending", None, None])]  # 2
    staff = [staff_row("equipo.csv", 2, "Profe", "LI", "FS", "Febrero", "Online")]
    return RosterModel(make_inputs(spark, ds, fs, staff, manifest=[*MANIFEST, ("grupo_9.csv", 77, None)]))
