"""Forecasts of delays from what is known before departure.

Each input's value stands for the mean delay of past flights with that value, drawn towards the overall mean where
these are few. For the flights that a model is fitted on, the means leave out their own part of the table, so a rare
value can't give away its own delay. Values that are missing or new stand for the overall mean.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import late_label_nullable, null_safe_row_hash
from skylane.operators.joins import BROADCAST_MAX_ROWS
from skylane.sources.store import TableStore, staged

FOLDS = 4
# Fold of rows that no model is fitted on: their means cover all flights.
ALL = -1
SMOOTHING = 20.0
OVERALL = "overall"


def inputs_known_before() -> dict[str, Column]:
    """What a flight's plan tells, by name."""
    plan = ["day_of_month", "day_of_week", "carrier", "origin_airport_id", "dest_airport_id"]
    return {c: F.col(c) for c in plan} | {"month": F.month("flight_date")}


def delay_targets() -> dict[str, Column]:
    return {"dep_delay": F.col("dep_delay").cast("double"), "arr_delay": F.col("arr_delay").cast("double"), "late": late_label_nullable("arr_delay").cast("double")}


def fold_of(columns: list[str], seed: int = 42) -> Column:
    """A row's fold by its content, so copies stay together."""
    return F.pmod(null_safe_row_hash(columns, seed=seed), F.lit(FOLDS)).cast("int")


def value_means(rows: DataFrame, inputs: Mapping[str, Column], targets: Mapping[str, Column], smoothing: float = SMOOTHING) -> DataFrame:
    """``input, value, fold, means``: smoothed target means per input value over all other folds, and over all (fold ALL).

    ``rows`` need a column ``fold``. One scan sums all inputs; the result grows with the number of distinct values.
    """
    pairs = [F.struct(F.lit(name).alias("input"), c.cast("string").alias("value")) for name, c in inputs.items()]
    pairs.append(F.struct(F.lit(OVERALL).alias("input"), F.lit("").alias("value")))
    long = rows.select("fold", F.explode(F.array(*pairs)).alias("p"), *[c.alias(f"t_{t}") for t, c in targets.items()]).where("p.value IS NOT NULL")
    sums = long.groupBy("p.input", "p.value", "fold").agg(*[F.count(f"t_{t}").alias(f"n_{t}") for t in targets], *[F.coalesce(F.sum(f"t_{t}"), F.lit(0.0)).alias(f"s_{t}") for t in targets])
    value, names = Window.partitionBy("input", "value"), [f"{k}_{t}" for t in targets for k in "ns"]
    others = sums.select("input", "value", "fold", *[(F.sum(c).over(value) - F.col(c)).alias(c) for c in names])
    whole = sums.groupBy("input", "value").agg(*[F.sum(c).alias(c) for c in names]).withColumn("fold", F.lit(ALL))
    sums = others.unionByName(whole)
    overall = sums.where(F.col("input") == OVERALL).select("fold", F.array(*[F.coalesce(F.try_divide(f"s_{t}", f"n_{t}"), F.lit(0.0)) for t in targets]).alias("overall"))
    smoothed = F.array(*[(F.col(f"s_{t}") + smoothing * F.col("overall")[i]) / (F.col(f"n_{t}") + smoothing) for i, t in enumerate(targets)])
    # One row per fold.
    return sums.join(F.broadcast(overall), "fold").select("input", "value", "fold", F.when(F.col("input") == OVERALL, F.col("overall")).otherwise(smoothed).alias("means"))


def with_means(rows: DataFrame, means: DataFrame, inputs: Mapping[str, Column]) -> DataFrame:
    """``rows`` (with ``fold``) and, per input, the array ``m_<input>`` of its value's target means; zeros where there is nothing to learn from."""
    overall = means.where(F.col("input") == OVERALL).select("fold", F.col("means").alias("overall"))
    none = F.array_repeat(F.lit(0.0), len(delay_targets()))
    few = means.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    rows = rows.join(F.broadcast(overall), "fold", "left")
    for name, c in inputs.items():
        one = means.where(F.col("input") == name).select(F.col("fold").alias("of_fold"), F.col("value").alias("of_value"), F.col("means").alias(f"m_{name}"))
        rows = rows.join(F.broadcast(one) if few else one, (F.col("fold") == F.col("of_fold")) & (c.cast("string") == F.col("of_value")), "left").drop("of_fold", "of_value")
        rows = rows.withColumn(f"m_{name}", F.coalesce(F.col(f"m_{name}"), F.col("overall"), none))
    return rows.drop("overall")


def fit_weights(rows: DataFrame, inputs: Mapping[str, Column], targets: Mapping[str, Column]) -> DataFrame:
    """``target, intercept, weights`` of one linear model per target over the means of ``with_means``.

    The model of ``late`` is logistic, the others are least squares. A target without rows to learn from gets no weight.
    """
    fitted = []
    for i, (name, target) in enumerate(targets.items()):
        known = rows.withColumn("y", target).where("y IS NOT NULL").select("y", *[F.col(f"m_{c}")[i].alias(f"x_{c}") for c in inputs])
        table = VectorAssembler(inputCols=[f"x_{c}" for c in inputs], outputCol="x").transform(known).select("y", "x")
        values = table.agg(F.count_distinct("y")).first()[0]
        if values < 2:
            only = table.agg(F.max("y")).first()[0] or 0.0
            fitted.append((name, (30.0 if only else -30.0) if name == "late" else float(only), [0.0] * len(inputs)))
            continue
        learner = LogisticRegression(featuresCol="x", labelCol="y", maxIter=50) if name == "late" else LinearRegression(featuresCol="x", labelCol="y", solver="normal")
        model = learner.fit(table)
        fitted.append((name, float(model.intercept), [float(w) for w in model.coefficients]))
    return rows.sparkSession.createDataFrame(fitted, "target string, intercept double, weights array<double>")


def predictions(weights: DataFrame, inputs: Mapping[str, Column], targets: Mapping[str, Column]) -> dict[str, Column]:
    """Per target the forecast as a column over the means of ``with_means``; that of ``late`` is a probability."""
    by_target, out = {r["target"]: r for r in weights.collect()}, {}
    for i, name in enumerate(targets):
        model = by_target[name]
        score = sum((F.col(f"m_{c}")[i] * w for c, w in zip(inputs, model["weights"])), F.lit(model["intercept"]))
        out[name] = 1 / (1 + F.exp(-score)) if name == "late" else score
    return out


MEANS_TABLE, WEIGHTS_TABLE = "forecast_value_means", "forecast_weights"


def train_forecast(flights: DataFrame, store: TableStore) -> None:
    """Learn from ``flights`` and store value means and weights, which become current together."""
    inputs, targets = inputs_known_before(), delay_targets()
    rows = flights.withColumn("fold", fold_of(flights.columns))
    versions = {MEANS_TABLE: store.write_version(value_means(rows, inputs, targets), MEANS_TABLE)}
    encoded = with_means(rows, store.read_version(MEANS_TABLE, versions[MEANS_TABLE]), inputs)
    encoded = staged(encoded.select("dep_delay", "arr_delay", *[f"m_{name}" for name in inputs]), "forecast_inputs")
    versions[WEIGHTS_TABLE] = store.write_version(fit_weights(encoded, inputs, targets), WEIGHTS_TABLE)
    store.commit_all(versions)


def forecast_flights(rows: DataFrame, store: TableStore, keep: list[str]) -> DataFrame:
    """``keep`` and both delay forecasts and the chance of a late arrival for every row, from the stored model; none is NULL."""
    inputs, targets = inputs_known_before(), delay_targets()
    planned = rows.select(*dict.fromkeys([*keep, "day_of_month", "day_of_week", "carrier", "origin_airport_id", "dest_airport_id", "flight_date"])).withColumn("fold", F.lit(ALL))
    forecast = predictions(store.read(WEIGHTS_TABLE), inputs, targets)
    names = {"dep_delay": "dep_delay_forecast", "arr_delay": "arr_delay_forecast", "late": "late_probability"}
    return with_means(planned, store.read(MEANS_TABLE), inputs).select(*keep, *[forecast[t].alias(n) for t, n in names.items()])
