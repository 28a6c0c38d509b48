"""Data-quality listings: what the load drops, refuses or cannot place.

These explain the rows that the model leaves out (invalid grade cells,
unmatched staff lines, unmapped files) or that block publishing (repeated
emails), so a data team can fix the inputs at their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions import MONTH_SHORT, map_values
from classbook.functions.text import WHITESPACE
from classbook.plans.model import RosterModel, as_timestamp, clean, cohort_key, grade_columns
from classbook.plans.model_sql import WHITESPACE_SQL, over_model
from classbook.schema import GRADES, LAYOUT_TRACK


def invalid_grade_cells_of(model: RosterModel) -> DataFrame:
    """(nombre_proyecto, raw_value, cells) for non-null cells that are not a valid grade."""
    lines = model.distinct_lines
    cols = grade_columns(lines)
    catalog = model.proyectos.select("nombre_proyecto")
    return (
        lines.select(*cols)
        .unpivot([], cols, "nombre_proyecto", "raw_value")
        .filter(F.col("raw_value").isNotNull() & ~F.col("raw_value").isin(*GRADES))
        .join(catalog, "nombre_proyecto", "left_semi")
        .groupBy("nombre_proyecto", "raw_value")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def duplicate_student_emails_of(model: RosterModel) -> DataFrame:
    return (
        model.roster_lines.filter(F.col("Email").isNotNull())
        .groupBy(F.col("Email").alias("email_alumno"))
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.count_distinct("source_file").alias("files"),
            F.min("id_alumno").alias("min_id_alumno"),
            F.max("id_alumno").alias("max_id_alumno"),
        )
        .filter(F.col("students") >= 2)
    )


def unmatched_staff_assignments_of(model: RosterModel) -> DataFrame:
    """Staff lines that yield no staff-to-cohort pair, with the reason.

    A line with a name always matches at least its own staff id, so a line
    goes unmatched exactly when its name is null or its cohort key names no
    cohort.
    """
    names = model.inputs.cohort_catalog.select(
        F.col("nombre_promocion").alias("cohort_key")
    ).distinct()
    lines = model.staff_lines.select(
        "source_file", "line_no", F.col("Nombre").alias("nombre_profesor"),
        cohort_key().alias("cohort_key"),
    )
    known = lines.join(names.withColumn("__known", F.lit(True)), "cohort_key", "left")
    return known.select(
        "source_file", "line_no", "nombre_profesor", "cohort_key",
        F.when(F.col("nombre_profesor").isNull(), F.lit("name"))
        .when(F.col("__known").isNull(), F.lit("cohort"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())


def staff_campus_conflicts_of(model: RosterModel) -> DataFrame:
    """Staff lines and the cohorts of another campus that their cohort key reaches.

    Campus names are compared without case and surrounding white space.
    """
    def folded(c: str) -> F.Column:
        return F.btrim(F.lower(F.col(c)), F.lit(WHITESPACE))

    lines = clean(model.inputs.staff_roster).dropDuplicates(["source_file", "line_no"])
    cohorts = model.inputs.cohort_catalog.join(model.campus, "id_campus").select(
        F.col("nombre_promocion").alias("cohort_key"), "id_promocion", "nombre_campus"
    )
    return (
        lines.filter(F.col("Nombre").isNotNull())
        .withColumn("cohort_key", cohort_key())
        .join(cohorts, "cohort_key")
        .filter(folded("Campus") != folded("nombre_campus"))
        .select(
            "source_file", "line_no", "id_promocion", F.col("Nombre").alias("nombre_profesor"),
            F.col("Campus").alias("campus_profesor"), "nombre_campus",
        )
    )


def repeated_staff_names_of(model: RosterModel) -> DataFrame:
    named = model.profesores.filter(F.col("nombre_profesor").isNotNull())
    ids = named.groupBy("nombre_profesor").agg(F.count(F.lit(1)).alias("staff_ids")).filter(
        F.col("staff_ids") >= 2
    )
    links = (
        model.staff_pairs.join(named.select("id_profesor", "nombre_profesor"), "id_profesor")
        .groupBy("nombre_profesor")
        .agg(
            F.count_distinct("id_promocion").alias("cohorts"),
            F.count(F.lit(1)).alias("links"),
        )
    )
    return ids.join(links, "nombre_profesor", "left").select(
        "nombre_profesor", "staff_ids",
        F.coalesce("cohorts", F.lit(0)).cast("long").alias("cohorts"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


def unmapped_roster_files_of(model: RosterModel) -> DataFrame:
    """Roster files that cannot reach a valid cohort of their own track.

    Lines are counted per file first, so every later join works on one row
    per file.
    """
    files = model.distinct_lines.groupBy("source_file", "layout").agg(
        F.count(F.lit(1)).alias("lines")
    )
    listed = model.inputs.roster_manifest.select(
        "source_file", F.col("id_promocion"), F.lit(True).alias("__listed")
    )
    cohorts = model.promocion.select(
        "id_promocion", F.col("id_especialidad").alias("__track"), F.lit(True).alias("__known")
    )
    layout_track = F.create_map(*[x for k, v in LAYOUT_TRACK.items() for x in (F.lit(k), F.lit(v))])
    reason = (
        F.when(F.col("__listed").isNull(), F.lit("unlisted"))
        .when(F.col("id_promocion").isNull(), F.lit("null_cohort"))
        .when(F.col("__known").isNull(), F.lit("unknown_cohort"))
        .when(F.col("__track") != F.element_at(layout_track, F.col("layout")), F.lit("other_track"))
    )
    return (
        files.join(listed, "source_file", "left")
        .join(cohorts, "id_promocion", "left")
        .select("source_file", "layout", "lines", "id_promocion", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def late_roster_lines_of(model: RosterModel) -> DataFrame:
    """Lines received after midnight of their cohort's start date, with whole days late."""
    starts = model.promocion.filter(F.col("fecha_comienzo").isNotNull()).select(
        "id_promocion", "fecha_comienzo"
    )
    return (
        model.distinct_lines.select("source_file", "line_no", "id_promocion", "received_at")
        .join(starts, "id_promocion")
        .filter(F.col("received_at") > F.col("fecha_comienzo").cast("timestamp_ntz"))
        .select(
            "source_file", "line_no", "id_promocion", as_timestamp("received_at"),
            F.datediff(F.to_date("received_at"), F.col("fecha_comienzo")).cast("long").alias("days_late"),
        )
    )


def parse_day_month_year(c: str) -> F.Column:
    """``dd/MM/yyyy`` text (two-digit day and month) as a date; anything else is null."""
    pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    iso = F.concat_ws(
        "-", F.regexp_extract(c, pattern, 3), F.regexp_extract(c, pattern, 2),
        F.regexp_extract(c, pattern, 1),
    )
    return F.when(F.col(c).rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def roster_cohort_drift_of(model: RosterModel) -> DataFrame:
    """Roster cells that disagree with the cohort their file is filed under.

    The load takes a student's cohort from the manifest and ignores the
    line's own month, campus and start-date cells; this lists every non-null
    such cell that contradicts the cohort (month: the cohort label after the
    track must start with the line's month, with Septiembre/Febrero in their
    short form; campus: the cohort's campus name; start date: the cohort's
    start date). Lines of unlisted files or unknown cohorts are left out.
    One pass over the lines after small joins; no shuffle of its own.
    """
    cohorts = model.promocion.join(model.campus, "id_campus", "left").select(
        "id_promocion",
        F.regexp_extract("nombre_promocion", r"^[^_]*_(.*)$", 1).alias("__label"),
        F.col("nombre_campus").alias("__campus"),
        F.col("fecha_comienzo").alias("__start"),
    )
    lines = model.distinct_lines.select(
        "source_file", "line_no", "id_promocion", "Promocion", "Campus", "Fecha_inicio"
    ).join(cohorts, "id_promocion")
    month = map_values(F.col("Promocion"), MONTH_SHORT)
    checks = [
        ("Promocion", F.col("Promocion"), F.col("__label"),
         F.col("__label").startswith(month)),
        ("Campus", F.col("Campus"), F.col("__campus"),
         F.col("Campus") == F.col("__campus")),
        ("Fecha_inicio", F.col("Fecha_inicio"), F.col("__start").cast("string"),
         parse_day_month_year("Fecha_inicio") == F.col("__start")),
    ]
    flagged = F.array_compact(
        F.array(
            *[
                F.when(
                    value.isNotNull() & ~F.coalesce(agrees, F.lit(False)),
                    F.struct(F.lit(name).alias("field"), value.alias("line_value"),
                             expected.alias("cohort_value")),
                )
                for name, value, expected, agrees in checks
            ]
        )
    )
    return (
        lines.select("source_file", "line_no", "id_promocion", flagged.alias("d"))
        .filter(F.size("d") > 0)
        .select("source_file", "line_no", "id_promocion", F.explode("d").alias("d"))
        .select("source_file", "line_no", "id_promocion", "d.field", "d.line_value", "d.cohort_value")
    )


# --- queries over a data folder --------------------------------------------

def _model(spark: SparkSession, folder: str) -> RosterModel:
    return RosterModel.from_folder(spark, folder)


def invalid_grade_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Grade cells the load drops as invalid, per project and exact raw value."""
    return invalid_grade_cells_of(_model(spark, folder))


def duplicate_student_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned emails held by more than one roster line."""
    return duplicate_student_emails_of(_model(spark, folder))


def unmatched_staff_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Staff lines that produce no staff-to-cohort link, with the reason."""
    return unmatched_staff_assignments_of(_model(spark, folder))


def staff_campus_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Staff lines that the load links to a cohort on another campus."""
    return staff_campus_conflicts_of(_model(spark, folder))


def repeated_staff_names(spark: SparkSession, folder: str) -> DataFrame:
    """Staff names on several lines, and the links the name match multiplies."""
    return repeated_staff_names_of(_model(spark, folder))


def unmapped_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Roster files whose lines cannot reach a valid cohort of their own track."""
    return unmapped_roster_files_of(_model(spark, folder))


def late_roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Roster lines received after their cohort had started."""
    return late_roster_lines_of(_model(spark, folder))


def roster_cohort_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Month, campus and start-date cells that contradict the line's manifest cohort."""
    return roster_cohort_drift_of(_model(spark, folder))


# --- the same listings in SQL, over the model CTEs --------------------------

INVALID_GRADE_CELLS_SQL = over_model("""
SELECT c.nombre_proyecto, c.cell AS raw_value, COUNT(*) AS cells
FROM cells c
WHERE c.cell IS NOT NULL AND c.cell NOT IN ('Apto', 'No Apto')
  AND c.nombre_proyecto IN (SELECT nombre_proyecto FROM proyectos)
GROUP BY c.nombre_proyecto, c.cell
""")

DUPLICATE_STUDENT_EMAILS_SQL = over_model("""
SELECT Email AS email_alumno, COUNT(*) AS students, COUNT(DISTINCT source_file) AS files,
       MIN(id_alumno) AS min_id_alumno, MAX(id_alumno) AS max_id_alumno
FROM keyed WHERE Email IS NOT NULL
GROUP BY Email HAVING COUNT(*) >= 2
""")

UNMATCHED_STAFF_ASSIGNMENTS_SQL = over_model("""
SELECT s.source_file, s.line_no, s.Nombre AS nombre_profesor, s.cohort_key,
       CASE WHEN s.Nombre IS NULL THEN 'name' ELSE 'cohort' END AS reason
FROM staff_keys s
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.source_file = s.source_file AND m.line_no = s.line_no)
""")

STAFF_CAMPUS_CONFLICTS_SQL = over_model(f"""
SELECT s.source_file, s.line_no, c.id_promocion, s.Nombre AS nombre_profesor,
       s.Campus AS campus_profesor, k.nombre_campus
FROM staff_keys s
JOIN cohort_catalog c ON c.nombre_promocion = s.cohort_key
JOIN campus k ON k.id_campus = c.id_campus
WHERE s.Nombre IS NOT NULL
  AND lower(trim(s.Campus, {WHITESPACE_SQL})) <> lower(trim(k.nombre_campus, {WHITESPACE_SQL}))
""")

REPEATED_STAFF_NAMES_SQL =over_model("""
SELECT p.nombre_profesor, p.staff_ids,
       (SELECT COUNT(DISTINCT pp.id_promocion) FROM profesor_promocion pp JOIN profesores x USING (id_profesor)
        WHERE x.nombre_profesor = p.nombre_profesor) AS cohorts,
       (SELECT COUNT(*) FROM profesor_promocion pp JOIN profesores x USING (id_profesor)
        WHERE x.nombre_profesor = p.nombre_profesor) AS links
FROM (SELECT nombre_profesor, COUNT(*) AS staff_ids FROM profesores
      WHERE nombre_profesor IS NOT NULL GROUP BY nombre_profesor HAVING COUNT(*) >= 2) p
""")

UNMAPPED_ROSTER_FILES_SQL = over_model("""
SELECT f.source_file, f.layout, f.lines, m.id_promocion,
       CASE WHEN m.source_file IS NULL THEN 'unlisted'
            WHEN m.id_promocion IS NULL THEN 'null_cohort'
            WHEN c.id_promocion IS NULL THEN 'unknown_cohort'
            ELSE 'other_track' END AS reason
FROM (SELECT source_file, layout, COUNT(*) AS lines FROM lines GROUP BY source_file, layout) f
LEFT JOIN roster_manifest m ON m.source_file = f.source_file
LEFT JOIN cohort_catalog c ON c.id_promocion = m.id_promocion
WHERE m.source_file IS NULL OR m.id_promocion IS NULL OR c.id_promocion IS NULL
   OR c.id_especialidad <> CASE f.layout WHEN 'DS' THEN 1 ELSE 2 END
""")

LATE_ROSTER_LINES_SQL = over_model("""
SELECT k.source_file, k.line_no, k.id_promocion, k.received_at,
       CAST(date_diff('day', p.fecha_comienzo, CAST(k.received_at AS DATE)) AS BIGINT) AS days_late
FROM keyed k JOIN promocion p ON p.id_promocion = k.id_promocion
WHERE p.fecha_comienzo IS NOT NULL AND k.received_at > CAST(p.fecha_comienzo AS TIMESTAMP)
""")

ROSTER_COHORT_DRIFT_SQL = over_model("""
, cohort_facts AS (
    SELECT p.id_promocion, regexp_extract(p.nombre_promocion, '^[^_]*_(.*)$', 1) AS cohort_label,
           c.nombre_campus AS cohort_campus, p.fecha_comienzo AS cohort_start
    FROM promocion p LEFT JOIN campus c ON c.id_campus = p.id_campus
),
drift_lines AS (
    SELECT k.source_file, k.line_no, k.id_promocion, k.Promocion, k.Campus, k.Fecha_inicio,
           f.cohort_label, f.cohort_campus, f.cohort_start,
           CASE WHEN regexp_matches(k.Fecha_inicio, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                THEN TRY_CAST(substr(k.Fecha_inicio, 7, 4) || '-' || substr(k.Fecha_inicio, 4, 2) || '-'
                              || substr(k.Fecha_inicio, 1, 2) AS DATE) END AS line_start
    FROM keyed k JOIN cohort_facts f ON f.id_promocion = k.id_promocion
)
SELECT source_file, line_no, id_promocion, 'Promocion' AS field, Promocion AS line_value, cohort_label AS cohort_value
FROM drift_lines
WHERE Promocion IS NOT NULL AND NOT COALESCE(starts_with(cohort_label,
      CASE Promocion WHEN 'Septiembre' THEN 'Sept' WHEN 'Febrero' THEN 'Feb' ELSE Promocion END), FALSE)
UNION ALL
SELECT source_file, line_no, id_promocion, 'Campus', Campus, cohort_campus FROM drift_lines
WHERE Campus IS NOT NULL AND NOT COALESCE(Campus = cohort_campus, FALSE)
UNION ALL
SELECT source_file, line_no, id_promocion, 'Fecha_inicio', Fecha_inicio, CAST(cohort_start AS VARCHAR) FROM drift_lines
WHERE Fecha_inicio IS NOT NULL AND NOT COALESCE(line_start = cohort_start, FALSE)
""")
