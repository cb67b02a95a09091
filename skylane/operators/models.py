"""Fitting and scoring the late-arrival and departure-delay models (MLlib).

All fits are distributed MLlib algorithms: least squares sums the normal
equations in one pass, the tree grows level by level from per-task histograms,
and logistic regression runs L-BFGS over per-task gradients. Only model
parameters and scalar metrics reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.sources.schemas import FEATURE_COLUMNS

TREE_MAX_DEPTH = 5
MIN_TREE_BINS = 32


def linear_fit(train: DataFrame) -> LinearRegressionModel:
    """Least squares of the 0/1 label on the features, with intercept, no penalty."""
    lr = LinearRegression(
        featuresCol="features", labelCol="label", predictionCol="score", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, solver="normal",
    )
    return lr.fit(train)


def linear_terms(model: LinearRegressionModel) -> list[tuple[str, float]]:
    """``(term, coefficient)``: the intercept, then one per feature in order."""
    return [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURE_COLUMNS, model.coefficients.toArray())
    ]


def linear_score(model: LinearRegressionModel, df: DataFrame, cut: float = 0.5) -> DataFrame:
    """Adds ``score`` (may leave 0..1) and ``prediction`` (1 when score > cut)."""
    scored = model.transform(df)
    return scored.withColumn("prediction", F.when(F.col("score") > F.lit(cut), 1).otherwise(0))


def tree_bins(n_carrier_values: int) -> int:
    """At least 32 bins and more bins than carrier categories."""
    return max(MIN_TREE_BINS, n_carrier_values + 1)


def tree_fit(train: DataFrame, n_carrier_values: int, seed: int = 42, max_depth: int = TREE_MAX_DEPTH) -> DecisionTreeClassificationModel:
    """Gini classification tree of depth at most ``max_depth``; carrier index is categorical."""
    dt = DecisionTreeClassifier(
        featuresCol="features", labelCol="label", maxDepth=max_depth, maxBins=tree_bins(n_carrier_values),
        impurity="gini", seed=seed,
    )
    # Naming both classes saves a pass over the rows that looks for the largest label.
    return dt.fit(train.withMetadata("label", {"ml_attr": {"name": "label", "type": "nominal", "vals": ["0", "1"]}}))


def tree_score(model: DecisionTreeClassificationModel, df: DataFrame) -> DataFrame:
    """Leaf class counts, class-1 probability and predicted class per row.

    A model trained on one class only has no entry for the other, which counts 0.
    """
    out = model.transform(df)
    raw = vector_to_array("rawPrediction")
    return out.select(
        "*",
        *[F.coalesce(F.get(raw, F.lit(k)), F.lit(0.0)).alias(f"raw_{k}") for k in (0, 1)],
        F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("probability_1"),
        F.col("prediction").cast("int").alias("predicted"),
    ).drop("prediction").withColumnRenamed("predicted", "prediction")


def logistic_fit(train: DataFrame) -> LogisticRegressionModel:
    """Logistic regression of the label on the features, with an intercept."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100).fit(train)


def logistic_score(model: LogisticRegressionModel, df: DataFrame, cut: float = 0.5) -> DataFrame:
    """Adds ``p`` (probability of label 1) and ``prediction`` (1 when p > cut), from the feature columns without building vectors."""
    margin = F.lit(float(model.intercept))
    for name, c in zip(FEATURE_COLUMNS, model.coefficients.toArray()):
        margin = margin + F.col(name) * F.lit(float(c))
    out = df.withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    return out.withColumn("prediction", F.when(F.col("p") > F.lit(cut), 1).otherwise(0))


def log_loss(p: str = "score", pos: str = "pos", neg: str = "neg", eps: float = 1e-15) -> Column:
    """Mean negative log-likelihood of ``pos`` rows of label 1 and ``neg`` others under each probability ``p``."""
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    return -F.sum(F.col(pos) * F.log(q) + F.col(neg) * F.log(1 - q)) / F.sum(F.col(pos) + F.col(neg))


def tree_description(model: DecisionTreeClassificationModel) -> list[tuple[str, float, int, int]]:
    """``(feature, importance, depth, n_nodes)`` per feature of a fitted tree."""
    imp = model.featureImportances.toArray()
    return [(name, float(imp[i]) if i < len(imp) else 0.0, model.depth, model.numNodes) for i, name in enumerate(FEATURE_COLUMNS)]

