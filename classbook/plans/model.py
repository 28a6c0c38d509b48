"""Build the eight-table relational model from wide roster files.

Flow (every step a lazy DataFrame; nothing is collected):

    roster_ds ─┐ clean ─ stack by name ─ + manifest cohort ─ number lines ─┬─ alumnos
    roster_fs ─┘                                                          └─ unpivot grades ─ keep valid
                                                                                ─ + project id ─ number ─ resultados
    staff_roster ─ clean ─ number lines ─┬─ profesores
                                         └─ name x cohort-key match ─ distinct pairs ─ number ─ profesor_promocion
    cohort_catalog ─ parse dates ─ promocion;   track/campus/project catalogs ─ as they are

Shuffles: one to number roster lines (it also collapses captured copies), one
to number grades, one each for staff lines and pairs; each numbering adds a
narrow shuffle of keys for its bucket sizes. Catalog joins are
broadcast because catalogs have a fixed size; tables that grow with the data
(manifest, cohort catalog) are left to adaptive execution, which broadcasts
them only when their measured size is under the threshold and otherwise
falls back to a sort-merge join with skew splitting.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbook.functions import (
    MONTH_SHORT,
    ROLE_CODES,
    composite_key,
    map_values,
    normalize_email,
    null_read,
    parse_iso_date,
)
from classbook.operators.keys import block_of, dense_ids
from classbook.plans.model_sql import over_model
from classbook.schema import GRADES, HEADER_REPAIRS, LOAD_ORDER
from classbook.sources import storage
from classbook.sources.tables import Inputs, read_inputs

# Columns that describe where a line came from; never cleaned.
LINE_COLUMNS = ("source_file", "line_no", "received_at")

# Column order of the stacked wide roster.
STACKED_COLUMNS = [
    "id_alumno", "id_promocion", "source_file", "line_no", "Nombre", "Email",
    "Promocion", "Fecha_inicio", "Campus", "Proyecto_HLF", "Proyecto_EDA",
    "Proyecto_BBDD", "Proyecto_ML", "Proyecto_Deployment", "Proyecto_WebDev",
    "Proyecto_FrontEnd", "Proyecto_Backend", "Proyecto_React", "Proyecto_FullStack",
    "Proyecto_Extra", "received_at",
]

# Roster columns that are not grades.
NON_GRADE_COLUMNS = frozenset(
    {"id_alumno", "id_promocion", "source_file", "line_no", "layout", "Nombre",
     "Email", "Promocion", "Fecha_inicio", "Campus", "received_at"}
)


def clean(df: DataFrame) -> DataFrame:
    """The one cleaner for every roster or staff frame.

    Null reading on every text cell; each further rule applies only where
    its column exists: email normalization, role codes, header repairs.
    Names and grades are otherwise untouched.
    """
    cols = set(df.columns)
    text = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in LINE_COLUMNS
    ]
    out = df.withColumns({c: null_read(c) for c in text})
    rules = {}
    if "Email" in cols:
        rules["Email"] = normalize_email("Email")
    if "Rol" in cols:
        rules["Rol"] = map_values("Rol", ROLE_CODES)
    if rules:
        out = out.withColumns(rules)
    renames = {k: v for k, v in HEADER_REPAIRS.items() if k in cols}
    return out.withColumnsRenamed(renames) if renames else out


def grade_columns(df: DataFrame) -> list[str]:
    """Grade columns of a (repaired) roster frame, in frame order."""
    return [c for c in df.columns if c not in NON_GRADE_COLUMNS]


def stack_rosters(ds: DataFrame, fs: DataFrame) -> DataFrame:
    """Both cleaned layouts stacked by column name, tagged with their layout."""
    return clean(ds).withColumn("layout", F.lit("DS")).unionByName(
        clean(fs).withColumn("layout", F.lit("FS")), allowMissingColumns=True
    )


def with_cohort(stacked: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each line with the cohort that the manifest gives its file, null if none."""
    return stacked.join(manifest.select("source_file", "id_promocion"), "source_file", "left")


def number_roster_lines(stacked: DataFrame, manifest: DataFrame, first: int = 1) -> DataFrame:
    """Attach each line's manifest cohort and number distinct lines ``first``...

    Order: cohort (nulls last), file, line. Captured copies of a line are
    collapsed in the same shuffle that numbers them. The cohort is the same for
    all lines of a file, so it joins the files' sizes and not every line.
    """
    return dense_ids(
        stacked,
        "id_alumno",
        order_by=["source_file", "line_no"],
        bucket_by=[F.col("source_file"), block_of("line_no")],
        collapse_copies=True,
        first=first,
        ahead=manifest.select("source_file", "id_promocion").distinct(),
    )


def valid_grades(
    lines: DataFrame, projects: DataFrame, carry: tuple[str, ...] = ("id_alumno",)
) -> DataFrame:
    """Valid grades of catalogued projects: (*carry, id_proyecto, ...).

    ``carry`` names columns of the roster lines (such as the student's id, name
    or cohort) to keep on every grade row. Taking them along while
    unpivoting means reports never join grades back to students.
    """
    catalog = (
        projects.select(
            "nombre_proyecto", "id_proyecto",
            F.col("id_especialidad").alias("id_especialidad_proyecto"),
        )
    )
    ids = list(carry)
    cols = [c for c in grade_columns(lines) if c not in ids]
    if not cols:
        cells = lines.select(*ids, F.lit(None).cast("string").alias("nombre_proyecto"),
                             F.lit(None).cast("string").alias("cell")).limit(0)
    else:
        cells = lines.select(*ids, *cols).unpivot(ids, cols, "nombre_proyecto", "cell")
    return (
        cells.filter(F.col("cell").isin(*GRADES))
        .join(catalog, "nombre_proyecto")
        .select(
            *ids, "id_proyecto", "nombre_proyecto", "id_especialidad_proyecto",
            F.col("cell").alias("resultado_final"),
        )
    )


def build_grades(keyed: DataFrame, projects: DataFrame) -> DataFrame:
    """The grade table: valid grades with catalog ids, numbered by project then student."""
    graded = valid_grades(keyed, projects).select("id_alumno", "id_proyecto", "resultado_final")
    return dense_ids(
        graded,
        "id_resultado",
        order_by=["id_proyecto", "id_alumno"],
        bucket_by=[F.col("id_proyecto"), block_of("id_alumno")],
    )


def number_staff_lines(staff: DataFrame) -> DataFrame:
    """Cleaned staff lines numbered 1..N by (file, line); copies collapsed."""
    return dense_ids(
        clean(staff),
        "id_profesor",
        order_by=["source_file", "line_no"],
        bucket_by=[F.col("source_file"), block_of("line_no")],
        collapse_copies=True,
    )


def cohort_key(track: str = "Curso", month: str = "Promocion") -> F.Column:
    """Cohort name a staff line points to: track + '_' + short month."""
    return composite_key(F.col(track), map_values(F.col(month), MONTH_SHORT))


def staff_cohort_links(keyed_staff: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(Nombre, id_promocion, first_line) per staff name and matched cohort.

    Matching is by exact cohort name; names are not unique, so one key may
    match several cohorts. ``first_line`` is the id of the earliest staff
    line that produced the match: line ids follow (file, line) order, so a
    minimum over a long replaces a minimum over (file, line) pairs and the
    aggregate stays a hash aggregate with map-side partial results.
    """
    lines = keyed_staff.select(
        "Nombre", F.col("id_profesor").alias("line_id"), cohort_key().alias("cohort_key")
    ).filter(F.col("Nombre").isNotNull() & F.col("cohort_key").isNotNull())
    names = cohorts.select(
        F.col("nombre_promocion").alias("cohort_key"), "id_promocion"
    )
    return (
        lines.join(names, "cohort_key")
        .groupBy("Nombre", "id_promocion")
        .agg(F.min("line_id").alias("first_line"))
    )


def staff_cohort_pairs(keyed_staff: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Distinct (id_profesor, id_promocion, first_line).

    Every id of a name links to every cohort any line of that name matches.
    The join runs name-level cohort sets against name-level ids, so it
    produces exactly the output pairs; it never forms the line-by-line
    product of a repeated name.
    """
    ids = keyed_staff.select("Nombre", "id_profesor").filter(F.col("Nombre").isNotNull())
    return staff_cohort_links(keyed_staff, cohorts).join(ids, "Nombre").select(
        "id_profesor", "id_promocion", "first_line"
    )


def build_bridge(keyed_staff: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The staff-to-cohort pairs numbered by first occurrence.

    Each first line is a bucket of its own, cut further by staff id, so a name
    on many lines is numbered by many tasks.
    """
    numbered = dense_ids(
        staff_cohort_pairs(keyed_staff, cohorts),
        "id_profesor_promocion",
        order_by=["first_line", "id_profesor", "id_promocion"],
        bucket_by=[block_of("first_line"), F.col("first_line"), block_of("id_profesor")],
        many_buckets=True,
    )
    return numbered.select("id_profesor_promocion", "id_profesor", "id_promocion")


def build_cohorts(cohort_catalog: DataFrame) -> DataFrame:
    """The typed cohort table: start date text read as a date, else null."""
    return cohort_catalog.select(
        "id_promocion",
        "nombre_promocion",
        parse_iso_date("fecha_comienzo").alias("fecha_comienzo"),
        "id_campus",
        "id_especialidad",
    )


class RosterModel:
    """The eight model tables, and the keyed intermediate frames they share.

    Properties are lazy and memoized per instance, so several reports built
    from one instance share plan fragments.

    With ``materialize=True`` the keyed frames that many branches read (the
    numbered roster and staff lines, the grade table and the bridge) are
    written once as Parquet under the session's shared folder and read back.
    Jobs with many consumers of the model (the validation summary, the run of
    all reports) then scan those columnar files, pruned to the columns each
    branch needs, instead of recomputing each shuffle per branch; the written
    files also cut the lineage a lost executor would have to replay. Jobs
    that read each table once are faster without it.

    Jobs that store all tables themselves also set ``stores_tables``: then only the
    numbered lines are written, and grades and bridge go straight to where the job stores them.

    Jobs that look lines up again later set ``keeps_places``: the written lines then keep their file and number.

    Jobs that can be stopped and run again name a ``work`` folder of their own. Frames that an
    earlier attempt wrote there in full are read back instead of being built again.
    """

    def __init__(
        self,
        inputs: Inputs,
        materialize: bool = False,
        stores_tables: bool = False,
        work: str | None = None,
        keeps_places: bool = False,
    ):
        self.inputs = inputs
        self.materialize = materialize
        self.stores_tables = stores_tables
        self.work = work
        self.keeps_places = keeps_places
        self._copies: list[str] = []

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        materialize: bool = False,
        stores_tables: bool = False,
        work: str | None = None,
    ) -> RosterModel:
        return cls(read_inputs(spark, folder), materialize, stores_tables, work)

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        if self.work is None:
            return self.stored(df)
        spark = df.sparkSession
        attempts = [f"{self.work}/{n}" for n in storage.list_names(spark, self.work) if n.startswith(f"{name}-")]
        path = next((a for a in attempts if storage.exists(spark, f"{a}/_SUCCESS")), None)
        if path is None:
            path = f"{self.work}/{name}-{uuid.uuid4().hex}"
            storage.write_table(df, path)
        self._copies.append(path)
        return spark.read.parquet(path)

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` computed once and written, for jobs that read it many times; see ``remove_copies``."""
        path = storage.job_dir(df.sparkSession, "materialized", uuid.uuid4().hex)
        storage.write_table(df, path)
        self._copies.append(path)
        return df.sparkSession.read.parquet(path)

    def remove_copies(self) -> None:
        """Delete the frames that this model wrote; it and what was built on it are used up."""
        while self._copies:
            storage.remove_own(self.inputs.roster_ds.sparkSession, self._copies.pop())

    def settle(self, result: DataFrame) -> DataFrame:
        """``result`` computed and stored now, so that the written frames can go."""
        path = storage.job_dir(result.sparkSession, "results", uuid.uuid4().hex)
        result.write.parquet(path)
        self.remove_copies()
        return result.sparkSession.read.parquet(path)

    # --- keyed intermediates -------------------------------------------
    @cached_property
    def roster_lines(self) -> DataFrame:
        """Distinct cleaned roster lines with id_alumno, id_promocion and layout.

        When materialized, only the columns the model tables and reports read
        are written: the student, the cohort and the grade cells.
        """
        stacked = stack_rosters(self.inputs.roster_ds, self.inputs.roster_fs)
        lines = number_roster_lines(stacked, self.inputs.roster_manifest)
        if self.materialize:
            places = ["source_file", "line_no"] if self.keeps_places else []
            lines = lines.select(
                "id_alumno", "id_promocion", "Nombre", "Email", "layout", *places, *grade_columns(lines)
            )
        return self._kept(lines, "roster_lines")

    @cached_property
    def distinct_lines(self) -> DataFrame:
        """Distinct cleaned roster lines with id_promocion and layout, without ids.

        Counts and totals need no numbering: captured copies collapse in one
        aggregate, which reads only the columns that a report uses.
        """
        if self.materialize:
            return self.roster_lines
        stacked = stack_rosters(self.inputs.roster_ds, self.inputs.roster_fs)
        lines = with_cohort(stacked, self.inputs.roster_manifest)
        return lines.dropDuplicates(["id_promocion", "source_file", "line_no"])

    @cached_property
    def staff_lines(self) -> DataFrame:
        """Distinct cleaned staff lines with id_profesor."""
        return self._kept(number_staff_lines(self.inputs.staff_roster), "staff_lines")

    # --- the eight tables ----------------------------------------------
    @cached_property
    def especialidad(self) -> DataFrame:
        return self.inputs.track_catalog.select("id_especialidad", "nombre_especialidad")

    @cached_property
    def campus(self) -> DataFrame:
        return self.inputs.campus_catalog.select("id_campus", "nombre_campus")

    @cached_property
    def proyectos(self) -> DataFrame:
        return self.inputs.project_catalog.select(
            "id_proyecto", "nombre_proyecto", "id_especialidad"
        )

    @cached_property
    def promocion(self) -> DataFrame:
        return build_cohorts(self.inputs.cohort_catalog)

    @cached_property
    def alumnos(self) -> DataFrame:
        return self.roster_lines.select(
            "id_alumno",
            F.col("Nombre").alias("nombre_alumno"),
            F.col("Email").alias("email_alumno"),
            "id_promocion",
        )

    @cached_property
    def resultados(self) -> DataFrame:
        grades = build_grades(self.roster_lines, self.proyectos)
        return grades if self.stores_tables else self._kept(grades, "resultados")

    @cached_property
    def grades(self) -> DataFrame:
        """Valid grades with their student's name and cohort, without grade ids."""
        return valid_grades(
            self.roster_lines.withColumnRenamed("Nombre", "nombre_alumno"),
            self.proyectos,
            carry=("id_alumno", "nombre_alumno", "id_promocion"),
        )

    @cached_property
    def anonymous_grades(self) -> DataFrame:
        """Valid grades with their student's cohort only, for totals."""
        return valid_grades(self.distinct_lines, self.proyectos, carry=("id_promocion",))

    @cached_property
    def profesores(self) -> DataFrame:
        return self.staff_lines.select(
            "id_profesor",
            F.col("Nombre").alias("nombre_profesor"),
            F.col("Rol").alias("rol_profesor"),
            F.col("Modalidad").alias("modalidad"),
        )

    @cached_property
    def profesor_promocion(self) -> DataFrame:
        bridge = build_bridge(self.staff_lines, self.inputs.cohort_catalog)
        return bridge if self.stores_tables else self._kept(bridge, "profesor_promocion")

    @cached_property
    def staff_pairs(self) -> DataFrame:
        """(id_profesor, id_promocion) of the bridge, without its ids."""
        if self.materialize:
            return self.profesor_promocion.select("id_profesor", "id_promocion")
        return staff_cohort_pairs(self.staff_lines, self.inputs.cohort_catalog).drop("first_line")

    @cached_property
    def staff_links(self) -> DataFrame:
        """Distinct (staff name, cohort) links: every id of the name holds each one."""
        return staff_cohort_links(self.staff_lines, self.inputs.cohort_catalog).select(
            F.col("Nombre").alias("nombre_profesor"), "id_promocion"
        )

    def tables(self) -> dict[str, DataFrame]:
        """All eight tables, parents first (load order)."""
        return {name: getattr(self, name) for name in LOAD_ORDER}

    def row_counts(self) -> dict[str, DataFrame]:
        """One single-row ``n`` frame per table: how many rows it holds.

        Ids are a one-to-one numbering, so counting needs no ids: lines are
        counted as distinct (file, line) keys, grades as distinct keys of
        valid catalogued cells, and links as the sum over staff names of
        (lines with the name) x (cohorts the name matches). Each count is a
        partial aggregate over key columns only. A materialized model counts
        its written tables instead.
        """
        if self.materialize:
            return {n: df.agg(F.count(F.lit(1)).alias("n")) for n, df in self.tables().items()}
        stacked = stack_rosters(self.inputs.roster_ds, self.inputs.roster_fs)
        line_keys = stacked.select("source_file", "line_no").distinct()
        cols = grade_columns(stacked)
        catalog = self.proyectos.select("nombre_proyecto")
        cells = (
            stacked.select("source_file", "line_no", *cols)
            .unpivot(["source_file", "line_no"], cols, "nombre_proyecto", "cell")
            .filter(F.col("cell").isin(*GRADES))
            .join(catalog, "nombre_proyecto", "left_semi")
            .select("source_file", "line_no", "nombre_proyecto")
            .distinct()
        )
        staff = clean(self.inputs.staff_roster).select(
            "source_file", "line_no", "Nombre", cohort_key().alias("cohort_key")
        ).distinct()
        lines_per_name = (
            staff.filter(F.col("Nombre").isNotNull())
            .groupBy("Nombre").agg(F.count(F.lit(1)).alias("ids"))
        )
        cohorts_per_name = (
            staff.filter(F.col("Nombre").isNotNull())
            .join(self.inputs.cohort_catalog.select(
                F.col("nombre_promocion").alias("cohort_key"), "id_promocion"), "cohort_key")
            .select("Nombre", "id_promocion").distinct()
            .groupBy("Nombre").agg(F.count(F.lit(1)).alias("cohorts"))
        )
        links = cohorts_per_name.join(lines_per_name, "Nombre").agg(
            F.coalesce(F.sum(F.col("cohorts") * F.col("ids")), F.lit(0)).alias("n")
        )
        def count(df: DataFrame) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias("n"))

        return {
            "especialidad": count(self.especialidad),
            "campus": count(self.campus),
            "profesores": count(staff.select("source_file", "line_no")),
            "promocion": count(self.promocion),
            "proyectos": count(self.proyectos),
            "alumnos": count(line_keys),
            "profesor_promocion": links,
            "resultados": count(cells),
        }


# --- queries over a data folder --------------------------------------------

def as_timestamp(c: str) -> F.Column:
    """A stored wall-clock time as a session-zone timestamp with the same clock reading."""
    return F.col(c).cast("timestamp").alias(c)


def rosters_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned wide row per distinct roster line, keyed by student id."""
    lines = RosterModel.from_folder(spark, folder).roster_lines
    return lines.select(*[as_timestamp(c) if c == "received_at" else c for c in STACKED_COLUMNS])


def staff_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned staff roster, one row per distinct (file, line)."""
    staff = read_inputs(spark, folder).staff_roster
    return clean(staff).dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", "Nombre", "Rol", "Curso", "Promocion", "Campus", "Modalidad"
    )


def build_alumnos(spark: SparkSession, folder: str) -> DataFrame:
    """The student table: one numbered row per distinct roster line."""
    return RosterModel.from_folder(spark, folder).alumnos


def build_resultados(spark: SparkSession, folder: str) -> DataFrame:
    """The grade table: valid grades of catalogued projects, numbered."""
    return RosterModel.from_folder(spark, folder).resultados


def build_profesores(spark: SparkSession, folder: str) -> DataFrame:
    """The staff table: one numbered row per distinct staff line."""
    return RosterModel.from_folder(spark, folder).profesores


def build_profesor_promocion(spark: SparkSession, folder: str) -> DataFrame:
    """The staff-to-cohort bridge: distinct pairs numbered by first occurrence."""
    return RosterModel.from_folder(spark, folder).profesor_promocion


def build_promocion(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort table with typed start dates."""
    return RosterModel.from_folder(spark, folder).promocion


# --- the build queries in SQL, over the model CTEs --------------------------

BUILD_ALUMNOS_SQL = over_model("SELECT * FROM alumnos")
BUILD_RESULTADOS_SQL = over_model("SELECT * FROM resultados")
BUILD_PROFESORES_SQL = over_model("SELECT * FROM profesores")
BUILD_PROFESOR_PROMOCION_SQL = over_model("SELECT * FROM profesor_promocion")
BUILD_PROMOCION_SQL = over_model("SELECT * FROM promocion")
ROSTERS_STACKED_SQL = over_model(
    "SELECT id_alumno, id_promocion, source_file, line_no, Nombre, Email, Promocion, "
    "Fecha_inicio, Campus, Proyecto_HLF, Proyecto_EDA, Proyecto_BBDD, Proyecto_ML, "
    "Proyecto_Deployment, Proyecto_WebDev, Proyecto_FrontEnd, Proyecto_Backend, "
    "Proyecto_React, Proyecto_FullStack, Proyecto_Extra, received_at FROM keyed"
)
STAFF_CLEAN_SQL = over_model(
    "SELECT source_file, line_no, Nombre, Rol, Curso, Promocion, Campus, Modalidad FROM staff"
)
