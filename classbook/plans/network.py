"""Clusters of cohorts that share teaching staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.operators.graph import bipartite_components
from classbook.plans.model import RosterModel
from classbook.plans.model_sql import over_model


def teaching_network_of(model: RosterModel) -> DataFrame:
    """(id_promocion, component_id, component_size) for every staffed cohort.

    Cohorts are joined through staff names: the name-level links are the
    bipartite edges, so a name linked to many cohorts adds one edge per
    cohort, never one per pair of cohorts.
    """
    return bipartite_components(model.staff_links, "nombre_profesor", "id_promocion").select(
        "id_promocion", F.col("component").alias("component_id"), "component_size"
    )


def teaching_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts grouped into clusters connected through shared staff."""
    return teaching_network_of(RosterModel.from_folder(spark, folder))


TEACHING_NETWORK_COMPONENTS_SQL = over_model("""
, named AS (
    SELECT DISTINCT pr.nombre_profesor, pp.id_promocion
    FROM profesor_promocion pp JOIN profesores pr USING (id_profesor)
),
adjacent AS (
    SELECT DISTINCT a.id_promocion AS a, b.id_promocion AS b
    FROM named a JOIN named b ON a.nombre_profesor = b.nombre_profesor
),
reach(a, b) AS (
    SELECT a, b FROM adjacent
    UNION
    SELECT r.a, j.b FROM reach r JOIN adjacent j ON j.a = r.b
),
comp AS (SELECT a AS id_promocion, MIN(b) AS component_id FROM reach GROUP BY a)
SELECT id_promocion, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp
""").replace("WITH", "WITH RECURSIVE", 1)
