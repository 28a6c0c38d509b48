"""The model written as plain SQL for DuckDB, used to test the Spark plans.

It is a deliberately naive formulation over the same input tables (registered
as views under their names): global ``row_number()`` windows for ids and the
line-by-line staff name self-join. Tests compare each Spark query with the SQL
built on top of ``MODEL_TABLES_SQL``.
"""

from __future__ import annotations

from classbook.functions.text import EMAIL_FOLD_FROM, EMAIL_FOLD_TO, NA_TOKENS, WHITESPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


NA_LIST = ", ".join(_quote(t) for t in NA_TOKENS)
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def nr(col: str) -> str:
    """Null reading of one cell."""
    return f"(CASE WHEN {col} IN ({NA_LIST}) THEN NULL ELSE {col} END)"


def email(col: str) -> str:
    """Email cleaning of one cell, after null reading."""
    return (
        f"translate(trim(lower({nr(col)}), {WHITESPACE_SQL}), "
        f"{_quote(EMAIL_FOLD_FROM)}, {_quote(EMAIL_FOLD_TO)})"
    )


DS_GRADES = ["Proyecto_HLF", "Proyecto_EDA", "Proyecto_BBDD", "Proyecto_ML", "Proyecto_Deployment"]
FS_GRADES = ["Proyecto_WebDev", "Proyecto_FrontEnd", "Proyecto_Backend", "Proyecto_React", "Proyecto_FullStack"]
ALL_GRADES = DS_GRADES + FS_GRADES + ["Proyecto_Extra"]


def _roster_select(layout: str) -> str:
    present = {
        "DS": {**{g: g for g in DS_GRADES}, "Proyecto_Extra": "Proyecto_Extra"},
        "FS": {**{g: g for g in FS_GRADES}, "Proyecto_FullStack": "Proyecto_FullSatck"},
    }[layout]
    table = "roster_ds" if layout == "DS" else "roster_fs"
    cells = [
        f"{nr(present[g])} AS {g}" if g in present else f"CAST(NULL AS VARCHAR) AS {g}"
        for g in ALL_GRADES
    ]
    return (
        f"SELECT DISTINCT source_file, line_no, '{layout}' AS layout, "
        f"{nr('Nombre')} AS Nombre, {email('Email')} AS Email, "
        f"{nr('Promocion')} AS Promocion, {nr('Fecha_inicio')} AS Fecha_inicio, "
        f"{nr('Campus')} AS Campus, {', '.join(cells)}, received_at FROM {table}"
    )


_CELLS = "\n    UNION ALL ".join(
    f"SELECT id_alumno, '{g}' AS nombre_proyecto, {g} AS cell FROM keyed" for g in ALL_GRADES
)

_DATE_RE = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$'"
_PARSED_DATE = (
    f"CASE WHEN regexp_matches(fecha_comienzo, {_DATE_RE}) THEN TRY_CAST("
    f"regexp_extract(fecha_comienzo, {_DATE_RE}, 1) || '-' || "
    f"lpad(regexp_extract(fecha_comienzo, {_DATE_RE}, 2), 2, '0') || '-' || "
    f"lpad(regexp_extract(fecha_comienzo, {_DATE_RE}, 3), 2, '0') AS DATE) END"
)

# Common table expressions defining the eight model tables (and the keyed
# intermediates ``keyed``, ``cells`` and ``staff_keyed``); append a SELECT.
MODEL_TABLES_SQL = f"""
WITH
lines AS (
    {_roster_select("DS")}
    UNION ALL
    {_roster_select("FS")}
),
keyed AS (
    SELECT row_number() OVER (ORDER BY m.id_promocion ASC NULLS LAST, l.source_file, l.line_no) AS id_alumno,
           m.id_promocion, l.*
    FROM lines l LEFT JOIN roster_manifest m ON m.source_file = l.source_file
),
alumnos AS (
    SELECT id_alumno, Nombre AS nombre_alumno, Email AS email_alumno, id_promocion FROM keyed
),
cells AS (
    {_CELLS}
),
resultados AS (
    SELECT row_number() OVER (ORDER BY p.id_proyecto, c.id_alumno) AS id_resultado,
           c.id_alumno, p.id_proyecto, c.cell AS resultado_final
    FROM cells c JOIN project_catalog p ON p.nombre_proyecto = c.nombre_proyecto
    WHERE c.cell IN ('Apto', 'No Apto')
),
staff AS (
    SELECT DISTINCT source_file, line_no, {nr('Nombre')} AS Nombre,
           CASE {nr('Rol')} WHEN 'Lead Instructor' THEN 'LI' WHEN 'Instructor' THEN 'LI'
                WHEN 'Teacher Assistant' THEN 'TA' ELSE {nr('Rol')} END AS Rol,
           {nr('Vertical')} AS Curso, {nr('Promocion')} AS Promocion,
           {nr('Campus')} AS Campus, {nr('Modalidad')} AS Modalidad
    FROM staff_roster
),
staff_keyed AS (
    SELECT row_number() OVER (ORDER BY source_file, line_no) AS id_profesor, * FROM staff
),
profesores AS (
    SELECT id_profesor, Nombre AS nombre_profesor, Rol AS rol_profesor, Modalidad AS modalidad
    FROM staff_keyed
),
staff_keys AS (
    SELECT *, Curso || '_' || (CASE Promocion WHEN 'Septiembre' THEN 'Sept'
                                              WHEN 'Febrero' THEN 'Feb' ELSE Promocion END) AS cohort_key
    FROM staff_keyed
),
matches AS (
    SELECT l.source_file, l.line_no, p.id_profesor, c.id_promocion
    FROM staff_keys l
    JOIN staff_keyed p ON p.Nombre = l.Nombre
    JOIN cohort_catalog c ON c.nombre_promocion = l.cohort_key
),
first_matches AS (
    SELECT *, row_number() OVER (PARTITION BY id_profesor, id_promocion
                                 ORDER BY source_file, line_no) AS rn
    FROM matches
),
profesor_promocion AS (
    SELECT row_number() OVER (ORDER BY source_file, line_no, id_profesor, id_promocion) AS id_profesor_promocion,
           id_profesor, id_promocion
    FROM first_matches WHERE rn = 1
),
promocion AS (
    SELECT id_promocion, nombre_promocion, {_PARSED_DATE} AS fecha_comienzo, id_campus, id_especialidad
    FROM cohort_catalog
),
especialidad AS (SELECT id_especialidad, nombre_especialidad FROM track_catalog),
campus AS (SELECT id_campus, nombre_campus FROM campus_catalog),
proyectos AS (SELECT id_proyecto, nombre_proyecto, id_especialidad FROM project_catalog)
"""


def over_model(select: str) -> str:
    """A full DuckDB statement: the model CTEs followed by ``select``."""
    return MODEL_TABLES_SQL + select
