"""Predict the last project of a track from the first four, with Spark ML.

Features are the four earlier grades of the student's track (1 = 'Apto',
0 = 'No Apto'), read row-wise from the keyed wide roster, so building the
training set needs no shuffle. The examples are written once: fitting reads them
many times, and numbering the roster lines for each pass would move them all again. One logistic regression is fitted per track
(a fixed, catalog-sized loop); training and scoring run as distributed
Spark ML jobs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.operators.reshape import union_all
from classbook.plans.analytics import catalogued_columns
from classbook.plans.model import RosterModel
from classbook.schema import GRADES


FEATURES = [f"f{i}" for i in range(1, 5)]


def track_projects(model: RosterModel) -> dict[int, list[str]]:
    """The first four and the last project of every track that has five, in id order."""
    cols = catalogued_columns(model)
    tracks = {t: [g.name for g in cols if g.id_especialidad == t] for t in sorted({g.id_especialidad for g in cols})}
    return {t: names[:5] for t, names in tracks.items() if len(names) >= 5}


def track_examples(model: RosterModel) -> DataFrame:
    """(id_alumno, track, f1..f4, label) per track in which a student is graded in all five projects."""
    examples = []
    for track, names in track_projects(model).items():
        graded = reduce(and_, [F.col(n).isin(*GRADES) for n in names])
        passed = [(F.col(n) == "Apto").cast("double").alias(f) for n, f in zip(names, [*FEATURES, "label"])]
        examples.append(F.when(graded, F.struct(F.lit(track).alias("track"), *passed)))
    return model.roster_lines.select("id_alumno", F.inline(F.array_compact(F.array(*examples))))


def predict_last_project_of(model: RosterModel) -> DataFrame:
    """(id_alumno, p_apto, label) for eligible students with an even id; trained on odd ids."""
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(model.stored(track_examples(model)))
    scored = []
    for track in track_projects(model):
        of_track = examples.filter(F.col("track") == track)
        fitted = LogisticRegression(maxIter=50, regParam=0.01).fit(of_track.filter(F.col("id_alumno") % 2 == 1))
        scored.append(
            fitted.transform(of_track.filter(F.col("id_alumno") % 2 == 0)).select(
                "id_alumno", vector_to_array("probability")[1].alias("p_apto"), "label"
            )
        )
    return union_all(scored)


def predict_project_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each even-id eligible student passes the track's last project."""
    model = RosterModel.from_folder(spark, folder)
    return model.settle(predict_last_project_of(model).select("id_alumno", "p_apto"))
