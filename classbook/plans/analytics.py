"""Follow-up analyses over the model: pass rates, progress, completion, staffing.

All of a student's grades sit on that student's roster line, so per-student
tallies are row-wise expressions over the keyed wide roster rather than an
unpivot followed by a shuffle on the student id. Per-cohort figures are then
partial aggregates (one row per cohort per task before the shuffle) joined to
the cohort, campus and track tables only after aggregation.

Which grade columns count is decided by the project catalog, a table with a
fixed number of rows; it is read to the driver once to build the column
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classbook.plans.model import RosterModel, grade_columns
from classbook.plans.model_sql import over_model


@dataclass(frozen=True)
class GradeColumn:
    name: str
    id_proyecto: int
    id_especialidad: int


def catalogued_columns(model: RosterModel) -> list[GradeColumn]:
    """Catalogued projects that are grade columns of the rosters, in id order."""
    present = set(grade_columns(model.distinct_lines))
    rows = model.proyectos.collect()
    return sorted(
        (
            GradeColumn(r["nombre_proyecto"], r["id_proyecto"], r["id_especialidad"])
            for r in rows
            if r["nombre_proyecto"] in present
        ),
        key=lambda g: g.id_proyecto,
    )


def _count_equal(cols: list[GradeColumn], value: str) -> Column:
    if not cols:
        return F.lit(0).cast("long")
    return sum(
        (F.when(F.col(g.name) == value, 1).otherwise(0) for g in cols), F.lit(0)
    ).cast("long")


def tallies(model: RosterModel) -> list[Column]:
    """Columns over a roster line: graded, aptos, no_aptos and per-track completion.

    ``complete_<track>`` is true when the line holds 'Apto' in every
    catalogued project of that track.
    """
    cols = catalogued_columns(model)
    tracks = sorted({g.id_especialidad for g in cols})
    aptos = _count_equal(cols, "Apto")
    no_aptos = _count_equal(cols, "No Apto")
    complete = {
        f"complete_{t}": _count_equal([g for g in cols if g.id_especialidad == t], "Apto")
        == F.lit(sum(1 for g in cols if g.id_especialidad == t))
        for t in tracks
    }
    return [
        (aptos + no_aptos).alias("graded"),
        aptos.alias("aptos"),
        no_aptos.alias("no_aptos"),
        *[v.alias(k) for k, v in complete.items()],
    ]


def student_tallies(model: RosterModel) -> DataFrame:
    """The tallies of each numbered student."""
    return model.roster_lines.select(
        "id_alumno",
        F.col("Nombre").alias("nombre_alumno"),
        F.col("Email").alias("email_alumno"),
        "id_promocion",
        *tallies(model),
    )


def placed_tallies(model: RosterModel) -> DataFrame:
    """The cohort and tallies of each student with a cohort, without ids."""
    return model.distinct_lines.filter(F.col("id_promocion").isNotNull()).select("id_promocion", *tallies(model))


def cohort_grade_totals(model: RosterModel) -> DataFrame:
    """(id_promocion, students, total_resultados, total_aptos) per non-null cohort id."""
    return (
        placed_tallies(model)
        .groupBy("id_promocion")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.sum("graded").alias("total_resultados"),
            F.sum("aptos").alias("total_aptos"),
        )
    )


def cohort_head_counts(model: RosterModel) -> DataFrame:
    """(id_promocion, students) per non-null cohort id of the student table."""
    return (
        model.distinct_lines.filter(F.col("id_promocion").isNotNull())
        .groupBy("id_promocion")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def _rate(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def project_difficulty_rank_of(model: RosterModel) -> DataFrame:
    tracks = (
        model.especialidad.select(
            F.col("id_especialidad").alias("id_especialidad_proyecto"), "nombre_especialidad"
        )
    )
    per_project = model.anonymous_grades.groupBy("nombre_proyecto", "id_especialidad_proyecto").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("resultado_final") == "No Apto").alias("no_aptos"),
    )
    ranked = Window.partitionBy("id_especialidad_proyecto").orderBy(F.col("fail_rate").desc())
    return (
        per_project.withColumn("fail_rate", F.col("no_aptos").cast("double") / F.col("total"))
        .join(tracks, "id_especialidad_proyecto", "left")
        .select(
            "nombre_proyecto",
            "nombre_especialidad",
            "fail_rate",
            F.dense_rank().over(ranked).cast("long").alias("rank_in_track"),
        )
    )


def results_wide_export_of(model: RosterModel) -> DataFrame:
    """Valid grades back in one row per graded student, one column per project.

    The inverse of the grade unpivot: each student's valid cells are already
    on its keyed roster line, so the pivot is a per-row projection with no
    shuffle.
    """
    cols = catalogued_columns(model)
    valid = {
        g.name: F.when(F.col(g.name).isin("Apto", "No Apto"), F.col(g.name)) for g in cols
    }
    out = model.roster_lines.select("id_alumno", *[v.alias(k) for k, v in valid.items()])
    if not cols:
        return out.limit(0)
    return out.filter(F.greatest(*[F.col(g.name).isNotNull() for g in cols]))


def approx_distinct_students_by_campus_of(model: RosterModel, lg_k: int = 14) -> DataFrame:
    """HLL sketches per cohort (partial aggregates), merged per campus.

    Sketching before the join means the student table is never joined or
    shuffled by campus, and a cohort holding a large share of students costs
    one sketch per task. lg_k = 14 gives about 0.8 % standard error.
    """
    sketches = (
        model.distinct_lines.filter(F.col("id_promocion").isNotNull())
        .groupBy("id_promocion")
        .agg(F.hll_sketch_agg("Email", lg_k).alias("sketch"))
    )
    campuses = model.campus
    return (
        sketches.join(model.promocion.select("id_promocion", "id_campus"), "id_promocion")
        .join(campuses, "id_campus")
        .groupBy("nombre_campus")
        .agg(F.hll_union_agg("sketch", True).alias("u"))
        .select("nombre_campus", F.hll_sketch_estimate("u").cast("long").alias("distinct_emails"))
    )


QUANTILES = [round(0.1 * i, 1) for i in range(1, 10)]


def pass_rate_by_cohort_of(model: RosterModel) -> DataFrame:
    return (
        cohort_grade_totals(model)
        .filter(F.col("total_resultados") > 0)
        .join(model.promocion.select("id_promocion", "nombre_promocion"), "id_promocion")
        .select(
            "id_promocion", "nombre_promocion", "total_resultados", "total_aptos",
            _rate("total_aptos", "total_resultados").alias("pass_rate"),
        )
    )


def approx_pass_rate_quantiles_of(
    model: RosterModel, min_grades: int = 20, accuracy: int = 10000
) -> DataFrame:
    rates = pass_rate_by_cohort_of(model).filter(F.col("total_resultados") >= min_grades)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return rates.agg(
        F.percentile_approx("pass_rate", qs, accuracy).alias("v")
    ).select(
        F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("pass_rate"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.pass_rate").alias("pass_rate"))


def pass_rate_by_campus_track_of(model: RosterModel) -> DataFrame:
    return (
        cohort_grade_totals(model)
        .join(model.promocion.select("id_promocion", "id_campus", "id_especialidad"), "id_promocion")
        .join(model.campus, "id_campus")
        .join(model.especialidad, "id_especialidad")
        .groupBy("nombre_campus", "nombre_especialidad")
        .agg(F.sum("total_resultados").alias("total_resultados"), F.sum("total_aptos").alias("total_aptos"))
        .filter(F.col("total_resultados") > 0)
        .select(
            "nombre_campus", "nombre_especialidad", "total_resultados", "total_aptos",
            _rate("total_aptos", "total_resultados").alias("pass_rate"),
        )
    )


def pass_rate_by_staff_of(model: RosterModel) -> DataFrame:
    totals = cohort_grade_totals(model)
    return (
        model.staff_pairs.join(totals, "id_promocion", "left")
        .groupBy("id_profesor")
        .agg(
            F.count(F.lit(1)).alias("cohorts"),
            F.coalesce(F.sum("total_resultados"), F.lit(0)).alias("total_resultados"),
            F.coalesce(F.sum("total_aptos"), F.lit(0)).alias("total_aptos"),
        )
        .join(model.profesores.select("id_profesor", "nombre_profesor"), "id_profesor")
        .select(
            "id_profesor", "nombre_profesor", "cohorts", "total_resultados", "total_aptos",
            _rate("total_aptos", "total_resultados").alias("pass_rate"),
        )
    )


def student_progress_of(model: RosterModel) -> DataFrame:
    return student_tallies(model).select("id_alumno", "id_promocion", "graded", "aptos", "no_aptos")


def students_failing_multiple_of(model: RosterModel, min_fails: int = 2) -> DataFrame:
    return student_tallies(model).filter(F.col("no_aptos") >= min_fails).select(
        "id_alumno", "nombre_alumno", "email_alumno", "id_promocion", "no_aptos"
    )


def students_without_results_of(model: RosterModel) -> DataFrame:
    return student_tallies(model).filter(F.col("graded") == 0).select(
        "id_alumno", "nombre_alumno", "id_promocion"
    )


def cohort_completion_of(model: RosterModel) -> DataFrame:
    students = placed_tallies(model)
    flags = [c for c in students.columns if c.startswith("complete_")]
    per_cohort = (
        students
        .groupBy("id_promocion")
        .agg(
            F.count(F.lit(1)).alias("students"),
            *[F.count_if(F.col(c)).alias(c) for c in flags],
        )
    )
    completed = F.lit(None).cast("long")
    for c in flags:
        track = int(c.split("_", 1)[1])
        completed = F.when(F.col("id_especialidad") == track, F.col(c)).otherwise(completed)
    # A track without catalogued columns requires nothing: every student completes.
    completed = F.coalesce(completed, F.col("students"))
    return (
        per_cohort.join(model.promocion.select("id_promocion", "id_especialidad"), "id_promocion")
        .select(
            "id_promocion", "students", completed.cast("long").alias("completed"),
            (completed / F.col("students")).cast("double").alias("completion_rate"),
        )
    )


def cohorts_without_staff_of(model: RosterModel) -> DataFrame:
    staffed = model.staff_links.select("id_promocion")
    return (
        model.promocion.join(staffed, "id_promocion", "left_anti")
        .join(cohort_head_counts(model), "id_promocion", "left")
        .select(
            "id_promocion", "nombre_promocion",
            F.coalesce("students", F.lit(0)).cast("long").alias("students"),
        )
    )


def staff_load_of(model: RosterModel) -> DataFrame:
    per_staff = (
        model.staff_pairs.join(cohort_head_counts(model), "id_promocion", "left")
        .groupBy("id_profesor")
        .agg(
            F.count(F.lit(1)).alias("cohorts"),
            F.coalesce(F.sum("students"), F.lit(0)).alias("students"),
        )
    )
    return model.profesores.join(per_staff, "id_profesor", "left").select(
        "id_profesor", "nombre_profesor", "rol_profesor",
        F.coalesce("cohorts", F.lit(0)).cast("long").alias("cohorts"),
        F.coalesce("students", F.lit(0)).cast("long").alias("students"),
    )


def role_mix_per_cohort_of(model: RosterModel) -> DataFrame:
    role = F.col("rol_profesor")
    return (
        model.staff_pairs.join(model.profesores.select("id_profesor", "rol_profesor"), "id_profesor")
        .groupBy("id_promocion")
        .agg(
            F.count_if(role == "LI").alias("li_staff"),
            F.count_if(role == "TA").alias("ta_staff"),
            F.count_if(role.isNull() | ~role.isin("LI", "TA")).alias("other_staff"),
        )
    )


def cohort_start_calendar_of(model: RosterModel) -> DataFrame:
    return (
        model.promocion.join(cohort_head_counts(model), "id_promocion", "left")
        .join(model.campus, "id_campus", "left")
        .join(model.especialidad, "id_especialidad", "left")
        .groupBy(
            F.date_format("fecha_comienzo", "yyyy-MM").alias("start_month"),
            "nombre_campus",
            "nombre_especialidad",
        )
        .agg(
            F.count(F.lit(1)).alias("cohorts"),
            F.coalesce(F.sum("students"), F.lit(0)).cast("long").alias("students"),
        )
    )


# --- queries over a data folder --------------------------------------------

def _model(spark: SparkSession, folder: str) -> RosterModel:
    return RosterModel.from_folder(spark, folder)


def project_difficulty_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Projects ranked within their track by failure rate (1 = hardest)."""
    return project_difficulty_rank_of(_model(spark, folder))


def results_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """One row per graded student with a column per project."""
    return results_wide_export_of(_model(spark, folder))


def approx_distinct_students_by_campus(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cleaned emails per campus of the students' cohorts."""
    return approx_distinct_students_by_campus_of(_model(spark, folder))


def approx_pass_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of cohort pass rates (cohorts with 20+ grades)."""
    return approx_pass_rate_quantiles_of(_model(spark, folder))


def pass_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Grades, passes and pass rate per cohort of the students."""
    return pass_rate_by_cohort_of(_model(spark, folder))


def pass_rate_by_campus_track(spark: SparkSession, folder: str) -> DataFrame:
    """Grades, passes and pass rate per campus and track."""
    return pass_rate_by_campus_track_of(_model(spark, folder))


def pass_rate_by_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of students in the cohorts each linked staff id teaches."""
    return pass_rate_by_staff_of(_model(spark, folder))


def student_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: projects graded, passed and failed."""
    return student_progress_of(_model(spark, folder))


def students_failing_multiple(spark: SparkSession, folder: str) -> DataFrame:
    """Students with two or more failed projects."""
    return students_failing_multiple_of(_model(spark, folder))


def students_without_results(spark: SparkSession, folder: str) -> DataFrame:
    """Students with no valid grade at all."""
    return students_without_results_of(_model(spark, folder))


def cohort_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort, students who passed every project of the cohort's track."""
    return cohort_completion_of(_model(spark, folder))


def cohorts_without_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts no staff member is linked to, with their head count."""
    return cohorts_without_staff_of(_model(spark, folder))


def staff_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff id, linked cohorts and the students in them."""
    return staff_load_of(_model(spark, folder))


def role_mix_per_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Per staffed cohort, lead instructors, teaching assistants and others."""
    return role_mix_per_cohort_of(_model(spark, folder))


def cohort_start_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts and students by start month, campus and track."""
    return cohort_start_calendar_of(_model(spark, folder))


# --- the same analyses in SQL, over the model CTEs --------------------------

_GRADED = """
graded AS (
    SELECT r.*, a.nombre_alumno, a.email_alumno, a.id_promocion, p.nombre_proyecto,
           p.id_especialidad AS id_especialidad_proyecto
    FROM resultados r JOIN alumnos a USING (id_alumno) JOIN proyectos p USING (id_proyecto)
),
per_student AS (
    SELECT a.id_alumno, a.id_promocion, COUNT(g.id_resultado) AS graded,
           COUNT(*) FILTER (WHERE g.resultado_final = 'Apto') AS aptos,
           COUNT(*) FILTER (WHERE g.resultado_final = 'No Apto') AS no_aptos
    FROM alumnos a LEFT JOIN graded g USING (id_alumno)
    GROUP BY a.id_alumno, a.id_promocion
),
cohort_totals AS (
    SELECT id_promocion, COUNT(*) AS total_resultados,
           COUNT(*) FILTER (WHERE resultado_final = 'Apto') AS total_aptos
    FROM graded WHERE id_promocion IS NOT NULL GROUP BY id_promocion
),
heads AS (
    SELECT id_promocion, COUNT(*) AS students FROM alumnos
    WHERE id_promocion IS NOT NULL GROUP BY id_promocion
)
"""


def _with_graded(select: str) -> str:
    return over_model("," + _GRADED + select)


PROJECT_DIFFICULTY_RANK_SQL = _with_graded("""
SELECT nombre_proyecto, e.nombre_especialidad, fail_rate,
       dense_rank() OVER (PARTITION BY id_especialidad_proyecto ORDER BY fail_rate DESC) AS rank_in_track
FROM (
    SELECT nombre_proyecto, id_especialidad_proyecto,
           CAST(COUNT(*) FILTER (WHERE resultado_final = 'No Apto') AS DOUBLE) / COUNT(*) AS fail_rate
    FROM graded GROUP BY nombre_proyecto, id_especialidad_proyecto
) t LEFT JOIN especialidad e ON e.id_especialidad = t.id_especialidad_proyecto
""")

STUDENT_PROGRESS_SQL = _with_graded("SELECT id_alumno, id_promocion, graded, aptos, no_aptos FROM per_student")

STUDENTS_FAILING_MULTIPLE_SQL = _with_graded("""
SELECT a.id_alumno, a.nombre_alumno, a.email_alumno, a.id_promocion, s.no_aptos
FROM per_student s JOIN alumnos a USING (id_alumno) WHERE s.no_aptos >= 2
""")

STUDENTS_WITHOUT_RESULTS_SQL = _with_graded("""
SELECT a.id_alumno, a.nombre_alumno, a.id_promocion
FROM alumnos a WHERE NOT EXISTS (SELECT 1 FROM resultados r WHERE r.id_alumno = a.id_alumno)
""")

PASS_RATE_BY_COHORT_SQL = _with_graded("""
SELECT c.id_promocion, p.nombre_promocion, c.total_resultados, c.total_aptos,
       CAST(c.total_aptos AS DOUBLE) / c.total_resultados AS pass_rate
FROM cohort_totals c JOIN promocion p USING (id_promocion)
""")

PASS_RATE_BY_CAMPUS_TRACK_SQL = _with_graded("""
SELECT ca.nombre_campus, e.nombre_especialidad, SUM(c.total_resultados)::BIGINT AS total_resultados,
       SUM(c.total_aptos)::BIGINT AS total_aptos,
       CAST(SUM(c.total_aptos) AS DOUBLE) / SUM(c.total_resultados) AS pass_rate
FROM cohort_totals c JOIN promocion p USING (id_promocion)
JOIN campus ca ON ca.id_campus = p.id_campus JOIN especialidad e ON e.id_especialidad = p.id_especialidad
GROUP BY ca.nombre_campus, e.nombre_especialidad
""")

PASS_RATE_BY_STAFF_SQL = _with_graded("""
SELECT pp.id_profesor, pr.nombre_profesor, COUNT(*) AS cohorts,
       COALESCE(SUM(c.total_resultados), 0)::BIGINT AS total_resultados,
       COALESCE(SUM(c.total_aptos), 0)::BIGINT AS total_aptos,
       CASE WHEN SUM(c.total_resultados) > 0
            THEN CAST(SUM(c.total_aptos) AS DOUBLE) / SUM(c.total_resultados) END AS pass_rate
FROM profesor_promocion pp JOIN profesores pr USING (id_profesor)
LEFT JOIN cohort_totals c USING (id_promocion)
GROUP BY pp.id_profesor, pr.nombre_profesor
""")

COHORT_COMPLETION_SQL = _with_graded(""", required AS (
    SELECT p.id_especialidad, COUNT(*) AS n FROM proyectos p
    WHERE p.nombre_proyecto IN ('Proyecto_HLF', 'Proyecto_EDA', 'Proyecto_BBDD', 'Proyecto_ML',
        'Proyecto_Deployment', 'Proyecto_WebDev', 'Proyecto_FrontEnd', 'Proyecto_Backend',
        'Proyecto_React', 'Proyecto_FullStack')
    GROUP BY p.id_especialidad
),
passes AS (
    SELECT a.id_alumno, a.id_promocion, pr.id_especialidad,
           COUNT(g.id_resultado) FILTER (WHERE g.resultado_final = 'Apto'
                                         AND g.id_especialidad_proyecto = pr.id_especialidad) AS passed
    FROM alumnos a JOIN promocion pr USING (id_promocion) LEFT JOIN graded g USING (id_alumno)
    GROUP BY a.id_alumno, a.id_promocion, pr.id_especialidad
)
SELECT s.id_promocion, COUNT(*) AS students,
       COUNT(*) FILTER (WHERE s.passed = COALESCE(q.n, 0)) AS completed,
       CAST(COUNT(*) FILTER (WHERE s.passed = COALESCE(q.n, 0)) AS DOUBLE) / COUNT(*) AS completion_rate
FROM passes s LEFT JOIN required q USING (id_especialidad)
GROUP BY s.id_promocion
""")

COHORTS_WITHOUT_STAFF_SQL = _with_graded("""
SELECT p.id_promocion, p.nombre_promocion, COALESCE(h.students, 0) AS students
FROM promocion p LEFT JOIN heads h USING (id_promocion)
WHERE NOT EXISTS (SELECT 1 FROM profesor_promocion pp WHERE pp.id_promocion = p.id_promocion)
""")

STAFF_LOAD_SQL = _with_graded("""
SELECT pr.id_profesor, pr.nombre_profesor, pr.rol_profesor,
       COUNT(pp.id_promocion) AS cohorts, COALESCE(SUM(h.students), 0)::BIGINT AS students
FROM profesores pr LEFT JOIN profesor_promocion pp USING (id_profesor)
LEFT JOIN heads h ON h.id_promocion = pp.id_promocion
GROUP BY pr.id_profesor, pr.nombre_profesor, pr.rol_profesor
""")

ROLE_MIX_PER_COHORT_SQL = _with_graded("""
SELECT pp.id_promocion,
       COUNT(*) FILTER (WHERE pr.rol_profesor = 'LI') AS li_staff,
       COUNT(*) FILTER (WHERE pr.rol_profesor = 'TA') AS ta_staff,
       COUNT(*) FILTER (WHERE pr.rol_profesor IS NULL OR pr.rol_profesor NOT IN ('LI', 'TA')) AS other_staff
FROM profesor_promocion pp JOIN profesores pr USING (id_profesor)
GROUP BY pp.id_promocion
""")

COHORT_START_CALENDAR_SQL = _with_graded("""
SELECT strftime(p.fecha_comienzo, '%Y-%m') AS start_month, ca.nombre_campus, e.nombre_especialidad,
       COUNT(*) AS cohorts, COALESCE(SUM(h.students), 0)::BIGINT AS students
FROM promocion p LEFT JOIN heads h USING (id_promocion)
LEFT JOIN campus ca ON ca.id_campus = p.id_campus
LEFT JOIN especialidad e ON e.id_especialidad = p.id_especialidad
GROUP BY 1, 2, 3
""")

RESULTS_WIDE_EXPORT_SQL = _with_graded("""
SELECT id_alumno,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_HLF') AS Proyecto_HLF,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_EDA') AS Proyecto_EDA,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_BBDD') AS Proyecto_BBDD,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_ML') AS Proyecto_ML,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_Deployment') AS Proyecto_Deployment,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_WebDev') AS Proyecto_WebDev,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_FrontEnd') AS Proyecto_FrontEnd,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_Backend') AS Proyecto_Backend,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_React') AS Proyecto_React,
       max(resultado_final) FILTER (WHERE nombre_proyecto = 'Proyecto_FullStack') AS Proyecto_FullStack
FROM graded GROUP BY id_alumno
""")
