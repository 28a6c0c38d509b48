"""Small invented inputs for tests: every name, email and grade here is made up."""

from __future__ import annotations

from pyspark.sql import SparkSession

from classbook.schema import INPUT_SCHEMAS
from classbook.sources.tables import Inputs

TRACKS = [(1, "DS"), (2, "FS")]
CAMPUSES = [(1, "Costa"), (2, "Sierra")]
PROJECTS = [
    (1, "Proyecto_HLF", 1), (2, "Proyecto_EDA", 1), (3, "Proyecto_BBDD", 1), (4, "Proyecto_ML", 1),
    (5, "Proyecto_Deployment", 1), (6, "Proyecto_WebDev", 2), (7, "Proyecto_FrontEnd", 2),
    (8, "Proyecto_Backend", 2), (9, "Proyecto_React", 2), (10, "Proyecto_FullStack", 2),
]
COHORTS = [
    (1, "DS_Sept", "2028-09-04", 1, 1),
    (2, "DS_Feb", "2029-02-05", 2, 1),
    (3, "FS_Sept", "2028-09-04", 1, 2),
    (4, "FS_Feb", "2029-2-5", 2, 2),
]
MANIFEST = [
    ("grupo_1.csv", 1, None), ("grupo_2.csv", 2, None),
    ("grupo_3.csv", 3, None), ("grupo_4.csv", 4, None),
]


def ds_row(file, line, name, email, grades, extra=None, received=None):
    return (file, line, name, email, "Septiembre", "04/09/2028", "Costa", *grades, extra, received)


def fs_row(file, line, name, email, grades, received=None):
    return (file, line, name, email, "Febrero", "05/02/2029", "Sierra", *grades, received)


def staff_row(file, line, name, role, track, month, mode):
    return (file, line, name, role, track, month, "Costa", mode)


def make_inputs(spark: SparkSession, ds, fs, staff, cohorts=COHORTS, manifest=MANIFEST) -> Inputs:
    def df(name, rows):
        return spark.createDataFrame(rows, INPUT_SCHEMAS[name])

    import datetime as dt

    stamp = dt.datetime(2024, 1, 1)
    return Inputs(
        track_catalog=df("track_catalog", TRACKS),
        campus_catalog=df("campus_catalog", CAMPUSES),
        project_catalog=df("project_catalog", PROJECTS),
        cohort_catalog=df("cohort_catalog", cohorts),
        roster_manifest=df("roster_manifest", [(f, c, d or stamp) for f, c, d in manifest]),
        roster_ds=df("roster_ds", [r[:-1] + ((r[-1] or stamp),) for r in ds]),
        roster_fs=df("roster_fs", [r[:-1] + ((r[-1] or stamp),) for r in fs]),
        staff_roster=df("staff_roster", staff),
    )


def clean_inputs(spark: SparkSession) -> Inputs:
    """A consistent little load: publishable as it is."""
    ok = ["Apto", "No Apto", "Apto", "Apto", "Apto"]
    ds = [
        ds_row("grupo_1.csv", 2, "Ana Uno", "ana_uno@example.org", ok),
        ds_row("grupo_1.csv", 3, "Bea Dos", "bea_dos@example.org", ["No Apto"] * 5),
        ds_row("grupo_2.csv", 2, "Carla Tres", "carla_tres@example.org", ok),
    ]
    fs = [
        fs_row("grupo_3.csv", 2, "Dani Cuatro", "dani_cuatro@example.org", ok),
        fs_row("grupo_4.csv", 2, "Eva Cinco", "eva_cinco@example.org", ok),
    ]
    staff = [
        staff_row("equipo.csv", 2, "Profe Uno", "LI", "DS", "Septiembre", "Presencial"),
        staff_row("equipo.csv", 3, "Profe Dos", "Teacher Assistant", "FS", "Febrero", "Online"),
    ]
    return make_inputs(spark, ds, fs, staff)
