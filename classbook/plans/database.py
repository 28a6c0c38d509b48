"""Model loads into a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.operators.reshape import union_all
from classbook.plans.model import RosterModel
from classbook.schema import LOAD_ORDER
from classbook.sources import jdbc

def _ensure_journal(spark: SparkSession, url: str, properties: Mapping[str, str]) -> None:
    conn = jdbc._connection(spark, url, properties)
    try:
        if not jdbc._table_exists(conn, "load_journal"):
            conn.createStatement().executeUpdate(
                "CREATE TABLE load_journal (run_id VARCHAR(64) PRIMARY KEY)"
            )
    finally:
        conn.close()


def _journaled(spark: SparkSession, url: str, properties: Mapping[str, str], run_id: str) -> bool:
    conn = jdbc._connection(spark, url, properties)
    try:
        rs = conn.createStatement().executeQuery(
            f"SELECT COUNT(*) FROM load_journal WHERE run_id = '{run_id}'"
        )
        rs.next()
        return rs.getLong(1) > 0
    finally:
        conn.close()


def _db_counts(spark: SparkSession, url: str, properties: Mapping[str, str]) -> DataFrame:
    sql = " UNION ALL ".join(
        f"SELECT CAST('{n}' AS VARCHAR(64)) AS \"table_name\", CAST(COUNT(*) AS BIGINT) AS \"rows_in_database\" FROM {n}"
        for n in LOAD_ORDER
    )
    return jdbc.read_query(spark, url, sql, properties)


def load_model_jdbc(
    spark: SparkSession,
    model: RosterModel,
    url: str,
    properties: Mapping[str, str],
    run_id: str,
) -> DataFrame:
    """Load the model in one transaction unless this run is already journaled.

    Returns (load_order, table_name, rows_built, rows_in_database, loaded,
    error); on a refused load the database keeps what it held before.
    """
    _ensure_journal(spark, url, properties)
    tables = model.tables()
    if _journaled(spark, url, properties, run_id):
        loaded, error = True, None
    else:
        # The journal row commits with the data, so a rerun never repeats a load.
        journal = f"INSERT INTO load_journal (run_id) VALUES ('{run_id}')"
        loaded, error = jdbc.load_model_transaction(spark, tables, url, properties, run_id, also=journal)
    built = union_all(
        [
            tables[name].agg(F.count(F.lit(1)).alias("rows_built")).select(
                F.lit(i).cast("long").alias("load_order"), F.lit(name).alias("table_name"), "rows_built"
            )
            for i, name in enumerate(LOAD_ORDER, start=1)
        ]
    )
    return (
        built.join(_db_counts(spark, url, properties), "table_name")
        .select(
            "load_order", "table_name", "rows_built", "rows_in_database",
            F.lit(loaded).alias("loaded"), F.lit(error).cast("string").alias("error"),
        )
        .orderBy("load_order")
    )
