"""Queries without a fixed answer, checked against brute force or their laws."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from classbook.plans import analytics, predict
from classbook.plans.model import RosterModel


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return RosterModel.from_folder(spark, small_dir)


def test_approx_distinct_emails_within_five_percent(spark, model):
    exact = {
        r["nombre_campus"]: r["n"]
        for r in model.alumnos.join(model.promocion, "id_promocion")
        .join(model.campus, "id_campus")
        .groupBy("nombre_campus")
        .agg(F.count_distinct("email_alumno").alias("n"))
        .collect()
    }
    got = {r["nombre_campus"]: r["distinct_emails"] for r in analytics.approx_distinct_students_by_campus_of(model).collect()}
    assert set(got) == set(exact)
    for campus, n in exact.items():
        assert abs(got[campus] - n) <= 0.05 * n


def test_pass_rate_deciles_rank_within_tolerance(spark, model):
    rates = sorted(
        r["pass_rate"]
        for r in analytics.pass_rate_by_cohort_of(model).filter(F.col("total_resultados") >= 20).collect()
    )
    got = analytics.approx_pass_rate_quantiles_of(model).collect()
    assert [round(r["quantile"], 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    n = len(rates)
    for r in got:
        lo = sum(1 for x in rates if x < r["pass_rate"])
        hi = sum(1 for x in rates if x <= r["pass_rate"])
        target = r["quantile"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_prediction_beats_chance_on_held_out_students(spark, model):
    scored = predict.predict_last_project_of(model)
    assert scored.filter(F.col("id_alumno") % 2 == 1).count() == 0
    assert scored.filter((F.col("p_apto") < 0) | (F.col("p_apto") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_apto", labelCol="label").evaluate(scored)
    assert auc >= 0.65
