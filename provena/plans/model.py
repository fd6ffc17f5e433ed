"""Which facilities will the desk override downward? A logistic model over scorecard features.

Training rows are the directory facilities that have an override in force;
the label says whether that override is below the computed score.  Features
are the scorecard's own inputs (filled fields, verification and presence
flags, conflict, child counts, the score).  Fitting and scoring run in Spark
ML, so training data is read in partitions and every facility of the
directory is scored in one distributed pass.

Facilities are split into training and held-out parts by a hash of their id,
which is stable across runs and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.plans.overrides import effective
from provena.sources.tables import Tables

FEATURES = [
    "filled_fields", "f_website", "f_phone", "f_update", "f_conflict", "f_followers", "f_posts",
    "log_equipment", "log_specialties", "trust_score",
]
HELD_OUT_SHARE = 5  # in tenths: ids hashing to 0..4 of 10 train, 5..9 are held out when evaluating


def features(t: Tables) -> DataFrame:
    """Every facility with model features, the label (NULL without an override) and its split."""
    eff = effective(t)
    return eff.selectExpr(
        "facility_id", "trust_score",
        "CAST(filled_fields AS DOUBLE) AS filled_fields",
        "CAST(has_website AS DOUBLE) AS f_website", "CAST(has_phone AS DOUBLE) AS f_phone",
        "CAST(has_update_date AS DOUBLE) AS f_update", "CAST(conflict AS DOUBLE) AS f_conflict",
        "CAST(has_followers AS DOUBLE) AS f_followers", "CAST(has_posts AS DOUBLE) AS f_posts",
        "log1p(equipment_count) AS log_equipment", "log1p(specialty_count) AS log_specialties",
        "score_source = 'override' AS has_override",
        "CASE WHEN score_source = 'override' THEN CAST(effective_score < trust_score AS DOUBLE) END AS label",
        f"pmod(xxhash64(facility_id), 10) < {10 - HELD_OUT_SHARE} AS in_training",
    )


def fit(train: DataFrame):
    """Fit the feature assembly and logistic regression on labelled rows."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train)


def scored_by(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("downward_probability", vector_to_array("probability")[1]).withColumn(
        "predicted_downward", F.col("prediction") == 1.0
    )


def override_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that the desk overrides each facility downward, for the whole directory.

    The model is fitted on every facility with an override in force.
    """
    rows = features(Tables(spark, folder))
    model = fit(rows.filter("label IS NOT NULL"))
    return scored_by(model, rows).selectExpr(
        "facility_id", "trust_score", "has_override", "CAST(label AS BOOLEAN) AS overridden_downward",
        "downward_probability", "predicted_downward",
    )


def held_out_accuracy(spark: SparkSession, folder: str) -> dict:
    """Fit on the training part, report accuracy on held-out labelled facilities and the majority rate."""
    rows = features(Tables(spark, folder)).filter("label IS NOT NULL")
    model = fit(rows.filter("in_training"))
    test = scored_by(model, rows.filter("NOT in_training"))
    r = test.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("downward_rate"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = max(r["downward_rate"], 1 - r["downward_rate"])
    return {"accuracy": r["accuracy"], "majority_rate": majority, "held_out": r["n"]}
