"""The training job and the model reports.

Rows are split with the partition-independent keyed split, the carrier index is
fitted on training rows only, and the features are written to the shared folder
once as plain numbers, so the fits, which pass over their rows many times, and the
scoring all read the same compact files without recomputing the split.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.columns import late_label, null_safe_row_hash
from skylane.operators import features, metrics, models, sampling
from skylane.plans import forecast
from skylane.sources.schemas import FEATURE_COLUMNS, FEATURE_INPUTS
from skylane.sources.store import TableStore, new_version, staged

METRIC_SCHEMA = "model string, split string, metric string, value double"
SPLIT_METRIC_SCHEMA = "split string, metric string, value double"


@dataclass
class FittedModels:
    indexer: StringIndexerModel
    train: DataFrame
    test: DataFrame
    linear: LinearRegressionModel | None
    tree: DecisionTreeClassificationModel


def split_features(rows: DataFrame, indexer: StringIndexerModel | None = None, seed: int = 42) -> tuple[StringIndexerModel, DataFrame, DataFrame]:
    """Split rows 80/20, drop rows with a NULL feature and assemble the features.

    Without a given indexer one is fitted on the training rows, with unseen
    carriers mapped to one extra index.
    """
    split = sampling.split_rows(rows, 0.8, seed)
    split = staged(features.complete_feature_rows(split).select("split", *FEATURE_INPUTS, "arr_delay"), "split_flights")
    if indexer is None:
        indexer = features.fit_carrier_indexer(split.where(F.col("split") == "train"), handle_invalid="keep")
    return indexer, *staged_features(split, indexer)


def staged_features(split: DataFrame, indexer: StringIndexerModel) -> tuple[DataFrame, DataFrame]:
    """Training and test features of split rows, written once for all passes."""
    assembled = features.with_vector(staged(features.assemble(split, indexer, keep=("split",)).drop("features"), "model_features"))
    return assembled.where(F.col("split") == "train"), assembled.where(F.col("split") == "test")


def fit_models(rows: DataFrame, seed: int = 42, linear: bool = True) -> FittedModels:
    """Fit the linear model (unless ``linear`` is false) and the decision tree on
    the training split."""
    indexer, train, test = split_features(rows, seed=seed)
    linear_model = models.linear_fit(train) if linear else None
    tree = models.tree_fit(train, len(indexer.labels) + 1, seed=seed)
    return FittedModels(indexer, train, test, linear_model, tree)


def evaluate(fitted: FittedModels) -> DataFrame:
    """Nine metric rows: linear accuracy, precision, recall on train and test;
    tree AUC from the class-1 probability, AUC from the class-1 leaf count and
    accuracy on test. Each split is labelled by the rows actually scored."""
    spark = fitted.train.sparkSession
    scored = models.linear_score(fitted.linear, fitted.train.unionByName(fitted.test))
    linear = {r["split"]: r for r in metrics.binary_metrics(scored, by=["split"]).collect()}
    rows = []
    for split in ("train", "test"):
        r = linear.get(split)
        for m in ("accuracy", "precision", "recall"):
            rows.append(("linear", split, m, None if r is None else r[m]))
    tree_scored = models.tree_score(fitted.tree, fitted.test)
    rows.append(("tree", "test", "auc", metrics.roc_auc_value(tree_scored, "probability_1")))
    rows.append(("tree", "test", "auc_raw", metrics.roc_auc_value(tree_scored, "raw_1")))
    rows.append(("tree", "test", "accuracy", metrics.accuracy(tree_scored).first()["accuracy"]))
    return spark.createDataFrame(rows, METRIC_SCHEMA)


LATE_LINEAR_MODEL, LATE_TREE_MODEL = "late_linear_model", "late_tree_model"


def train_and_evaluate(rows: DataFrame, seed: int = 42, store: TableStore | None = None) -> DataFrame:
    """The training job on raw or prepared flight rows; returns its metric rows.

    With a ``store`` both fitted models are kept there, each with its carrier index, for later scoring.
    """
    fitted = fit_models(rows, seed)
    if store is not None:
        save_model(fitted.indexer, fitted.linear, store, LATE_LINEAR_MODEL)
        save_model(fitted.indexer, fitted.tree, store, LATE_TREE_MODEL)
    return evaluate(fitted)


def tree_test_predictions(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Leaf class counts, class-1 probability and predicted class per test row."""
    fitted = fit_models(rows, seed, linear=False)
    return models.tree_score(fitted.tree, fitted.test).select("label", "raw_0", "raw_1", "probability_1", "prediction")


def decision_tree_model(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Describe the fitted tree: per feature its importance, with depth and node count."""
    fitted = fit_models(rows, seed, linear=False)
    spark = rows.sparkSession
    return spark.createDataFrame(
        models.tree_description(fitted.tree), "feature string, importance double, depth int, n_nodes int"
    ).withColumn("max_bins", F.lit(fitted.tree.getMaxBins()))


# -- models over model_feature_rows ---------------------------------------------------------


def model_feature_rows(flights: DataFrame) -> DataFrame:
    """All flights rows with complete inputs, indexed with an indexer fitted on all rows."""
    return features.assemble(flights, features.fit_carrier_indexer(flights))


def linear_delay_model(flights: DataFrame) -> DataFrame:
    """Least-squares coefficients over all model feature rows, no split."""
    model = models.linear_fit(model_feature_rows(flights))
    return flights.sparkSession.createDataFrame(models.linear_terms(model), "term string, coefficient double")


LINEAR_MODEL = "linear_delay_model"


def save_model(indexer: StringIndexerModel, model: Model, store: TableStore, name: str) -> str:
    """Store carrier index, feature vector and model as one pipeline, a new committed version; returns the version."""
    version = new_version()
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    PipelineModel([indexer, assembler, model]).write().save(store.version_path(name, version))
    store.commit(name, version, n_rows=0)
    return version


def load_model(store: TableStore, name: str) -> PipelineModel:
    version = store.current_version(name)
    if version is None:
        raise KeyError(f"no stored model {name!r}")
    return PipelineModel.load(store.version_path(name, version))


def save_linear_model(flights: DataFrame, store: TableStore) -> str:
    """Fit the linear model on all complete rows and store it with its carrier index."""
    indexer = features.fit_carrier_indexer(flights, handle_invalid="keep")
    return save_model(indexer, models.linear_fit(features.assemble(flights, indexer)), store, LINEAR_MODEL)


def score_delivered_rows(typed: DataFrame, store: TableStore) -> DataFrame:
    """``file_name, line_no, score, prediction`` of every complete delivered row, from the stored linear model and carrier index.

    A carrier that the index lacks gets the number of carriers it holds. The flights that the model was fitted on aren't read.
    """
    scored = models.linear_score(load_model(store, LINEAR_MODEL), features.complete_feature_rows(typed))
    return scored.select("file_name", "line_no", "score", "prediction")


def score_with_saved_model(flights: DataFrame, store: TableStore) -> DataFrame:
    """Score every complete row with the stored linear model and the carrier index it was fitted with."""
    rows = features.complete_feature_rows(flights).withColumn("label", late_label("arr_delay"))
    scored = models.linear_score(load_model(store, LINEAR_MODEL), rows)
    return scored.select("label", vector_to_array("features").alias("features"), "score", "prediction")


def logistic_delay_model(flights: DataFrame, seed: int = 42) -> DataFrame:
    """Logistic model on the training split, scored on both splits."""
    spark = flights.sparkSession
    indexer = features.fit_carrier_indexer(flights)
    train, test = staged_features(sampling.split_rows(flights, 0.8, seed), indexer)
    model = models.logistic_fit(train)
    rows = []
    right = F.sum(F.when(F.col("score") > 0.5, F.col("pos")).otherwise(F.col("neg")))
    values = {"accuracy": right / F.sum(F.col("pos") + F.col("neg")), "log_loss": models.log_loss()}
    for name, part in (("train", train), ("test", test)):
        summary = metrics.score_summary(models.logistic_score(model, part), values, "p")
        rows += [(name, metric, summary[metric]) for metric in ("auc", "accuracy", "log_loss")]
    return spark.createDataFrame(rows, SPLIT_METRIC_SCHEMA)


DEPARTURE_INPUTS = ["day_of_month", "day_of_week", "carrier", "origin_airport_id", "dest_airport_id"]


def departure_delay_model(flights: DataFrame, seed: int = 42) -> DataFrame:
    """Predict departure delay from calendar, carrier and airports only.

    Each input's value stands for its mean departure delay, for training rows over the other folds alone, and
    least squares combines the five means. Arrival delay is not used.
    Reports rmse, mae and the rmse of always predicting the training mean.
    """
    spark = flights.sparkSession
    inputs, targets = {c: F.col(c) for c in DEPARTURE_INPUTS}, {"dep_delay": F.col("dep_delay").cast("double")}
    known = flights.where(" AND ".join(f"{c} IS NOT NULL" for c in [*DEPARTURE_INPUTS, "dep_delay"]))
    fold = F.when(F.col("split") == "train", forecast.fold_of(flights.columns, seed)).otherwise(forecast.ALL)
    split = sampling.split_rows(known, 0.8, seed).withColumn("fold", fold).checkpoint(eager=True)
    train = F.col("split") == "train"
    means = forecast.value_means(split.where(train), inputs, targets).checkpoint(eager=True)
    encoded = forecast.with_means(split, means, inputs).checkpoint(eager=True)
    weights = forecast.fit_weights(encoded.where(train), inputs, targets)
    mean = float(split.where(train).agg(F.avg("dep_delay")).first()[0] or 0.0)
    scored = encoded.select("split", F.col("dep_delay").alias("y"), forecast.predictions(weights, inputs, targets)["dep_delay"].alias("pred"))
    summary = scored.groupBy("split").agg(
        F.sqrt(F.avg((F.col("pred") - F.col("y")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("pred") - F.col("y"))).alias("mae"),
        F.sqrt(F.avg((F.lit(mean) - F.col("y")) ** 2)).alias("baseline_rmse"),
    ).collect()
    by_split = {r["split"]: r for r in summary}
    rows = []
    for split_name in ("train", "test"):
        r = by_split.get(split_name)
        for m in ("rmse", "mae", "baseline_rmse"):
            rows.append((split_name, m, None if r is None else float(r[m])))
    return spark.createDataFrame(rows, SPLIT_METRIC_SCHEMA)


CHOSEN_LATE_MODEL = "chosen_late_model"
CANDIDATES = ("linear", "tree_3", "tree_5", "tree_8", "logistic")


def _fit_candidate(name: str, rows: DataFrame, n_carriers: int, seed: int) -> Model:
    if name == "linear":
        return models.linear_fit(rows)
    if name == "logistic":
        return models.logistic_fit(rows)
    return models.tree_fit(rows, n_carriers, seed, max_depth=int(name.removeprefix("tree_")))


def _late_auc(name: str, model: Model, rows: DataFrame) -> float | None:
    scored = model.transform(rows)
    score = F.col("score") if name == "linear" else F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return metrics.roc_auc_value(scored.select("label", score.cast("double").alias("late_score")), "late_score")


def choose_late_model(flights: DataFrame, store: TableStore, n_folds: int = 3, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """``candidate, cv_auc, chosen, test_auc``: the late-arrival models compared by cross-validation on the training rows.

    All candidates see the same folds; equal rows share one. The best mean area under the ROC curve wins (ties: the first of
    CANDIDATES), and only that model is fitted on all training rows, scored once on the test rows and
    stored. ``parallelism`` fits run at a time. A fold with one class only doesn't count.
    """
    indexer = features.fit_carrier_indexer(flights, handle_invalid="keep")
    _, train, test = split_features(flights, indexer=indexer, seed=seed)
    fold = F.pmod(null_safe_row_hash([*FEATURE_COLUMNS, "label"], seed=seed + 1), F.lit(n_folds))
    train = features.with_vector(staged(train.drop("features").withColumn("fold", fold), "model_folds"))
    n_carriers = len(indexer.labels) + 1

    def judge(task: tuple[str, int]) -> float | None:
        name, k = task
        part = train.where(F.col("fold") != k)
        return _late_auc(name, _fit_candidate(name, part, n_carriers, seed), train.where(F.col("fold") == k))

    tasks = [(name, k) for name in CANDIDATES for k in range(n_folds)]
    with ThreadPoolExecutor(parallelism) as pool:
        found = dict(zip(tasks, pool.map(judge, tasks)))
    means = {}
    for name in CANDIDATES:
        areas = [found[name, k] for k in range(n_folds) if found[name, k] is not None]
        means[name] = sum(areas) / len(areas) if areas else None
    best = max(CANDIDATES, key=lambda name: -1.0 if means[name] is None else means[name])
    model = _fit_candidate(best, train, n_carriers, seed)
    save_model(indexer, model, store, CHOSEN_LATE_MODEL)
    rows = [(name, means[name], name == best, _late_auc(name, model, test) if name == best else None) for name in CANDIDATES]
    return flights.sparkSession.createDataFrame(rows, "candidate string, cv_auc double, chosen boolean, test_auc double")
