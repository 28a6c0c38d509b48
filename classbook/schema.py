"""Declared schemas: the raw input tables and the eight-table relational model.

The model specs carry everything a relational database would enforce (primary
keys, required columns, unique sets, allowed values, text lengths, foreign
keys) so that the checks in ``classbook.operators.constraints`` can enforce
them on Spark DataFrames before anything is published.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()

ROSTER_COMMON = ["Nombre", "Email", "Promocion", "Fecha_inicio", "Campus"]

# Grade column headers of each roster layout, as written in the files.
DS_GRADE_HEADERS = [
    "Proyecto_HLF", "Proyecto_EDA", "Proyecto_BBDD", "Proyecto_ML",
    "Proyecto_Deployment", "Proyecto_Extra",
]
FS_GRADE_HEADERS = [
    "Proyecto_WebDev", "Proyecto_FrontEnd", "Proyecto_Backend", "Proyecto_React",
    "Proyecto_FullSatck",
]

# Headers of the text files that rosters and staff are delivered in.
CSV_HEADERS = {
    "roster_ds": [*ROSTER_COMMON, *[c for c in DS_GRADE_HEADERS if c != "Proyecto_Extra"]],
    "roster_fs": [*ROSTER_COMMON, *FS_GRADE_HEADERS],
    "staff_roster": ["Nombre", "Rol", "Vertical", "Promocion", "Campus", "Modalidad"],
}

# Header repairs applied wherever the header is present.
HEADER_REPAIRS = {"Proyecto_FullSatck": "Proyecto_FullStack", "Vertical": "Curso"}

# Track id of each roster layout.
LAYOUT_TRACK = {"DS": 1, "FS": 2}


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "track_catalog": _struct([("id_especialidad", L), ("nombre_especialidad", S)]),
    "campus_catalog": _struct([("id_campus", L), ("nombre_campus", S)]),
    "project_catalog": _struct(
        [("id_proyecto", L), ("nombre_proyecto", S), ("id_especialidad", L)]
    ),
    "cohort_catalog": _struct(
        [
            ("id_promocion", L), ("nombre_promocion", S), ("fecha_comienzo", S),
            ("id_campus", L), ("id_especialidad", L),
        ]
    ),
    "roster_manifest": _struct(
        [("source_file", S), ("id_promocion", L), ("delivered_at", TS)]
    ),
    "roster_ds": _struct(
        [("source_file", S), ("line_no", L)]
        + [(c, S) for c in ROSTER_COMMON + DS_GRADE_HEADERS]
        + [("received_at", TS)]
    ),
    "roster_fs": _struct(
        [("source_file", S), ("line_no", L)]
        + [(c, S) for c in ROSTER_COMMON + FS_GRADE_HEADERS]
        + [("received_at", TS)]
    ),
    "staff_roster": _struct(
        [("source_file", S), ("line_no", L)]
        + [(c, S) for c in ["Nombre", "Rol", "Vertical", "Promocion", "Campus", "Modalidad"]]
    ),
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[tuple[str, T.DataType]]
    primary_key: str
    unique: list[tuple[str, ...]] = field(default_factory=list)
    lengths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: list[ForeignKey] = field(default_factory=list)

    @property
    def schema(self) -> T.StructType:
        return _struct(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def required(self) -> list[str]:
        """Non-key columns that must hold a value (every column is NOT NULL)."""
        return [n for n, _ in self.columns if n != self.primary_key]


ROLES = ("TA", "LI")
MODES = ("Online", "Presencial")
GRADES = ("Apto", "No Apto")

# The model, listed parents first: the order in which tables are loaded.
MODEL: list[TableSpec] = [
    TableSpec(
        "especialidad",
        [("id_especialidad", L), ("nombre_especialidad", S)],
        "id_especialidad",
        unique=[("nombre_especialidad",)],
        lengths={"nombre_especialidad": 50},
    ),
    TableSpec(
        "campus",
        [("id_campus", L), ("nombre_campus", S)],
        "id_campus",
        unique=[("nombre_campus",)],
        lengths={"nombre_campus": 50},
    ),
    TableSpec(
        "profesores",
        [("id_profesor", L), ("nombre_profesor", S), ("rol_profesor", S), ("modalidad", S)],
        "id_profesor",
        lengths={"nombre_profesor": 100, "rol_profesor": 20, "modalidad": 20},
        domains={"rol_profesor": ROLES, "modalidad": MODES},
    ),
    TableSpec(
        "promocion",
        [
            ("id_promocion", L), ("nombre_promocion", S), ("fecha_comienzo", D),
            ("id_campus", L), ("id_especialidad", L),
        ],
        "id_promocion",
        lengths={"nombre_promocion": 50},
        foreign_keys=[
            ForeignKey("id_campus", "campus", "id_campus"),
            ForeignKey("id_especialidad", "especialidad", "id_especialidad"),
        ],
    ),
    TableSpec(
        "proyectos",
        [("id_proyecto", L), ("nombre_proyecto", S), ("id_especialidad", L)],
        "id_proyecto",
        unique=[("nombre_proyecto",)],
        lengths={"nombre_proyecto": 100},
        foreign_keys=[ForeignKey("id_especialidad", "especialidad", "id_especialidad")],
    ),
    TableSpec(
        "alumnos",
        [("id_alumno", L), ("nombre_alumno", S), ("email_alumno", S), ("id_promocion", L)],
        "id_alumno",
        unique=[("email_alumno",)],
        lengths={"nombre_alumno": 100, "email_alumno": 120},
        foreign_keys=[ForeignKey("id_promocion", "promocion", "id_promocion")],
    ),
    TableSpec(
        "profesor_promocion",
        [("id_profesor_promocion", L), ("id_profesor", L), ("id_promocion", L)],
        "id_profesor_promocion",
        unique=[("id_profesor", "id_promocion")],
        foreign_keys=[
            ForeignKey("id_profesor", "profesores", "id_profesor"),
            ForeignKey("id_promocion", "promocion", "id_promocion"),
        ],
    ),
    TableSpec(
        "resultados",
        [("id_resultado", L), ("id_alumno", L), ("id_proyecto", L), ("resultado_final", S)],
        "id_resultado",
        unique=[("id_alumno", "id_proyecto")],
        lengths={"resultado_final": 20},
        domains={"resultado_final": GRADES},
        foreign_keys=[
            ForeignKey("id_alumno", "alumnos", "id_alumno"),
            ForeignKey("id_proyecto", "proyectos", "id_proyecto"),
        ],
    ),
]

MODEL_BY_NAME: dict[str, TableSpec] = {t.name: t for t in MODEL}
LOAD_ORDER: list[str] = [t.name for t in MODEL]
