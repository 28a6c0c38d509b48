"""Edge cases on invented rows, checked against the rules as stated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from classbook.plans import quality
from classbook.plans.model import RosterModel
from tests.builders import COHORTS, MANIFEST, ds_row, fs_row, make_inputs, staff_row

APTO5 = ["Apto"] * 5


@pytest.fixture(scope="module")
def model(spark):
    # Every person, email and file here is made up for the test.
    ds = [
        ds_row("grupo_1.csv", 2, "Ana", "ana@example.org", ["Apto", None, "apto", "Pendiente", "Apto "],
               received=None),
        ds_row("grupo_1.csv", 3, "ñ" * 100, "n100@example.org", APTO5),
        ds_row("grupo_1.csv", 4, "ñ" * 101, "n101@example.org", APTO5),
        ds_row("sin_manifiesto.csv", 2, "Sin Lista", "sl@example.org", APTO5),
        ds_row("cohorte_99.csv", 2, "Cohorte Rara", "c99@example.org", APTO5),
        ds_row("cohorte_nula.csv", 2, "Cohorte Nula", "cn@example.org", APTO5),
        ds_row("ds_en_fs.csv", 2, "Mal Archivada", "ma@example.org", APTO5),
    ]
    fs = [fs_row("grupo_3.csv", 2, "Dani", "dani@example.org", APTO5)]
    staff = [
        staff_row("equipo.csv", 2, "Repetida", "LI", "DS", "Septiembre", "Online"),
        staff_row("equipo.csv", 3, "Repetida", "TA", "FS", "Septiembre", "Presencial"),
        staff_row("equipo.csv", 4, "Sin Mes", "LI", "DS", None, "Online"),
        staff_row("equipo.csv", 5, "Mayo", "LI", "DS", "Mayo", "Online"),
        staff_row("equipo.csv", 6, None, "LI", "DS", "Febrero", "Online"),
    ]
    manifest = [*MANIFEST, ("cohorte_99.csv", 99, None), ("cohorte_nula.csv", None, None),
                ("ds_en_fs.csv", 3, None)]
    return RosterModel(make_inputs(spark, ds, fs, staff, cohorts=COHORTS, manifest=manifest))


def test_invalid_grade_spellings_are_dropped_and_ids_stay_gap_free(model):
    ana = model.alumnos.filter(F.col("nombre_alumno") == "Ana").first()["id_alumno"]
    grades = model.resultados.filter(F.col("id_alumno") == ana).collect()
    assert [g["resultado_final"] for g in grades] == ["Apto"]
    ids = sorted(r["id_resultado"] for r in model.resultados.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_one_name_on_two_lines_links_each_id_to_each_cohort(model):
    ids = [r["id_profesor"] for r in model.profesores.filter(F.col("nombre_profesor") == "Repetida").collect()]
    assert len(ids) == 2
    links = model.profesor_promocion.filter(F.col("id_profesor").isin(ids)).collect()
    assert sorted((r["id_profesor"], r["id_promocion"]) for r in links) == sorted(
        (i, c) for i in ids for c in (1, 3)
    )


def test_unknown_month_or_name_stays_in_staff_but_not_in_the_bridge(model):
    assert model.profesores.count() == 5
    reasons = {
        r["line_no"]: r["reason"] for r in quality.unmatched_staff_assignments_of(model).collect()
    }
    assert reasons == {4: "cohort", 5: "cohort", 6: "name"}


def test_unmapped_file_reasons(model):
    got = {r["source_file"]: r["reason"] for r in quality.unmapped_roster_files_of(model).collect()}
    assert got == {
        "sin_manifiesto.csv": "unlisted",
        "cohorte_99.csv": "unknown_cohort",
        "cohorte_nula.csv": "null_cohort",
        "ds_en_fs.csv": "other_track",
    }


def test_cohort_drift_fields(model):
    got = {
        (r["source_file"], r["field"]): (r["line_value"], r["cohort_value"])
        for r in quality.roster_cohort_drift_of(model).collect()
    }
    # DS lines say Septiembre, Costa, 04/09/2028, which also fits cohort 3 (FS_Sept, Costa,
    # same day), so even the DS file filed there shows no drift. The FS line filed under
    # cohort 3 says Febrero, Sierra, 05/02/2029: all three cells drift.
    assert got == {
        ("grupo_3.csv", "Promocion"): ("Febrero", "Sept"),
        ("grupo_3.csv", "Campus"): ("Sierra", "Costa"),
        ("grupo_3.csv", "Fecha_inicio"): ("05/02/2029", "2028-09-04"),
    }
