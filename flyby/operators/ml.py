"""A hazard classifier trained on current approaches with Spark MLlib.

Logistic regression on magnitude, log diameter, velocity and log miss
distance; missing features are imputed with training medians.  Training and
scoring are distributed (MLlib aggregates gradients with tree aggregation),
and every current approach is scored, including those without a known flag.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("f_magnitude", "f_log_diameter", "f_velocity", "f_log_miss")


def _positive_log(c: str):
    v = F.col(c)
    return F.when(v.isNotNull() & (v > 0) & ~F.isnan(v), F.log10(v))


def hazard_features(current: DataFrame) -> DataFrame:
    """Numeric features of each approach (NULL where a value is unusable)."""
    vel = F.col("velocity_kms")
    return current.select(
        "id", "close_approach_date", "is_hazardous",
        F.col("absolute_magnitude").alias("f_magnitude"),
        _positive_log("avg_diameter_km").alias("f_log_diameter"),
        F.when(~F.isnan(vel), vel).alias("f_velocity"),
        _positive_log("miss_distance_km").alias("f_log_miss"))


def hazard_classifier(current: DataFrame) -> DataFrame:
    """Train on approaches with a known flag; score every approach.

    Returns ``id, close_approach_date, is_hazardous, hazard_probability,
    predicted_hazardous``.
    """
    feats = hazard_features(current)
    scored = _fit(feats).transform(feats)
    return scored.select(
        "id", "close_approach_date", "is_hazardous",
        vector_to_array("probability")[1].alias("hazard_probability"),
        (F.col("prediction") == 1.0).alias("predicted_hazardous"))


def _fit(feats: DataFrame):
    """Fit imputation, scaling and logistic regression on rows with a known flag."""
    imputer = Imputer(inputCols=list(FEATURES), outputCols=[f"{c}_i" for c in FEATURES],
                      strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_i" for c in FEATURES], outputCol="raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = (feats.where(F.col("is_hazardous").isNotNull())
             .withColumn("label", F.col("is_hazardous").cast("double")))
    return Pipeline(stages=[imputer, assembler, scaler, lr]).fit(train)


def held_out_quality(current: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> dict:
    """Train on part of the approaches with a known flag and score the rest.

    Returns the held-out area under the ROC curve, accuracy, the accuracy of
    always predicting the majority flag, and the number of held-out rows.
    The split hashes the approach key, so it does not depend on partitioning.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = current.where(F.col("is_hazardous").isNotNull())
    bucket = F.abs(F.xxhash64("id", "close_approach_date", F.lit(seed))) % 10_000
    cut = int(test_fraction * 10_000)
    train = labelled.where(bucket >= cut)
    test = labelled.where(bucket < cut)
    model = _fit(hazard_features(train))
    scored = model.transform(hazard_features(test)).withColumn(
        "label", F.col("is_hazardous").cast("double"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                       F.avg("label").alias("rate"), F.count(F.lit(1)).alias("n")).first()
    return {"auc": auc, "accuracy": stats["acc"],
            "majority_accuracy": max(stats["rate"], 1 - stats["rate"]), "n_test": stats["n"]}
