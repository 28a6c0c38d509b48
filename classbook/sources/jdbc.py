"""Relational databases over JDBC: one-transaction model loads and report reads.

Loading: executors write every table into its own staging table in parallel
(``numPartitions`` connections, ``batchsize`` rows per round trip), each in
its own short transaction. One connection on the driver then creates any
missing target table from the declared specs (keys, NOT NULL, UNIQUE, CHECK,
foreign keys) and moves the staged rows into the targets, parents first,
inside a single transaction: either all eight tables are loaded or, on any
constraint error, none. Staging tables are dropped afterwards either way.

The driver connection comes from the JVM of a classic session (not Spark
Connect). Reading a report runs its SQL inside the database through Spark's
JDBC source; large tables can be read in parallel ranges of a numeric column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from classbook.schema import LOAD_ORDER, MODEL_BY_NAME, TableSpec
from classbook.sources.model_store import conform


def _sql_type(t: T.DataType, length: int | None) -> str:
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, T.DateType):
        return "DATE"
    return f"VARCHAR({length or 255})"


def create_table_sql(spec: TableSpec, name: str | None = None) -> str:
    """DDL of one model table with all its declared constraints."""
    cols = [
        f"{c} {_sql_type(t, spec.lengths.get(c))} NOT NULL" for c, t in spec.columns
    ]
    cons = [f"PRIMARY KEY ({spec.primary_key})"]
    cons += [f"UNIQUE ({', '.join(u)})" for u in spec.unique]
    cons += [
        f"CHECK ({c} IN ({', '.join(repr(v) for v in allowed)}))"
        for c, allowed in spec.domains.items()
    ]
    cons += [
        f"FOREIGN KEY ({fk.column}) REFERENCES {fk.parent} ({fk.parent_column})"
        for fk in spec.foreign_keys
    ]
    return f"CREATE TABLE {name or spec.name} ({', '.join(cols + cons)})"


STAGED_TEXT = 32_000


def staged_column(spec: TableSpec, column: str) -> str:
    """A staged column in SQL, with text as VARCHAR.

    Spark creates text columns with the dialect's default text type (a large
    object in some databases, which cannot be compared), so text is cast on
    its way into the target. The cast is far wider than any declared size: a
    narrower one would cut text silently, while the target refuses long text.
    """
    t = dict(spec.columns)[column]
    if isinstance(t, T.StringType):
        return f'CAST("{column}" AS VARCHAR({STAGED_TEXT}))'
    return f'"{column}"'


def error_text(exc: Exception) -> str:
    """The database's own message for a failed statement."""
    java = getattr(exc, "java_exception", None)
    msg = str(java.getMessage()) if java is not None else str(exc)
    return msg or type(exc).__name__


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, name: str) -> bool:
    meta = conn.getMetaData()
    for candidate in (name.upper(), name.lower(), name):
        rs = meta.getTables(None, None, candidate, None)
        if rs.next():
            return True
    return False


def load_model_transaction(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    run_id: str,
    num_partitions: int = 8,
    batch_size: int = 10000,
    also: str | None = None,
) -> tuple[bool, str | None]:
    """Load the eight tables, and run the statement ``also``, in one transaction; (loaded, error message)."""
    staging = {name: f"stg_{run_id}_{name}" for name in LOAD_ORDER}
    for name in LOAD_ORDER:
        (
            conform(tables[name], MODEL_BY_NAME[name])
            .write.option("numPartitions", num_partitions)
            .option("batchsize", batch_size)
            .jdbc(url, staging[name], mode="overwrite", properties=dict(properties))
        )
    conn = _connection(spark, url, properties)
    try:
        st = conn.createStatement()
        # Schema first, committed on its own: targets exist even if the data is refused.
        for name in LOAD_ORDER:
            if not _table_exists(conn, name):
                st.executeUpdate(create_table_sql(MODEL_BY_NAME[name]))
        conn.setAutoCommit(False)
        error = None
        try:
            for name in LOAD_ORDER:
                spec = MODEL_BY_NAME[name]
                cols = spec.column_names
                quoted = ", ".join(staged_column(spec, c) for c in cols)
                st.executeUpdate(
                    f"INSERT INTO {name} ({', '.join(cols)}) SELECT {quoted} FROM {staging[name]}"
                )
            if also:
                st.executeUpdate(also)
            conn.commit()
        except Exception as exc:
            conn.rollback()
            error = error_text(exc)
        conn.setAutoCommit(True)
        for name in LOAD_ORDER:
            if _table_exists(conn, staging[name]):
                st.executeUpdate(f"DROP TABLE {staging[name]}")
        return error is None, error
    finally:
        conn.close()


def write_plain(
    tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], prefix: str = ""
) -> None:
    """Write each table as a plain (unconstrained) database table, replacing it."""
    for name, df in tables.items():
        conform(df, MODEL_BY_NAME[name]).write.jdbc(
            url, f"{prefix}{name}", mode="overwrite", properties=dict(properties)
        )


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str]) -> DataFrame:
    """The result of ``sql``, computed by the database, as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str],
) -> DataFrame:
    """A table read by ``partitions`` parallel range queries on a numeric column."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=dict(properties),
    )
