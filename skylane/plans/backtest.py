"""The late-arrival model month by month: fitted on all earlier months, judged on the next.

Least squares needs only sums of products. These are taken once per month and carrier; adding up those of earlier months
gives every month's fit without another scan of the flights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from skylane.functions.columns import late_label
from skylane.operators import features, metrics
from skylane.operators.joins import broadcast_if_small
from skylane.sources.schemas import FEATURE_COLUMNS

# All but the carrier's number, which differs from month to month.
FIXED = [c for c in FEATURE_COLUMNS if c != "carrier_index"]
SUMMED = [*FIXED, "label"]
PAIRS = [(a, b) for i, a in enumerate(SUMMED) for b in SUMMED[i:]]


def least_squares(sums: Row) -> tuple[float, list[float]]:
    """Intercept and coefficients (as FEATURE_COLUMNS) from a month's sums; of equally good fits the smallest."""
    names = [*FEATURE_COLUMNS, "label"]

    def product(a: str, b: str) -> float:
        for name in (f"{a}*{b}", f"{b}*{a}"):
            if name in sums:
                return sums[name]
        raise KeyError(name)

    mean = np.array([sums[c] for c in names], float) / sums["n"]
    cov = np.array([[product(a, b) for b in names] for a in names], float) / sums["n"] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(cov)[:-1], 0))
    used = scale > 1e-9 * np.maximum(np.abs(mean[:-1]), 1)
    w = np.zeros(len(scale))
    s = scale[used]
    w[used] = np.linalg.pinv(cov[:-1, :-1][np.ix_(used, used)] / np.outer(s, s), rcond=1e-10, hermitian=True) @ (cov[:-1, -1][used] / s) / s
    return float(mean[-1] - w @ mean[:-1]), [float(x) for x in w]


def monthly_model_backtest(flights: DataFrame, cut: float = 0.5) -> DataFrame:
    """One row per calendar month but the first: size of both parts, late share, accuracy, precision and recall.

    Carriers are numbered by falling frequency over the earlier months alone; one that is new in the month gets the
    number of carriers known. Flights of later months never change a row.
    """
    spark = flights.sparkSession
    rows = features.complete_feature_rows(flights).where(F.col("flight_date").isNotNull())
    rows = rows.select(F.trunc("flight_date", "month").alias("month"), "carrier", *[F.col(c).cast("double").alias(c) for c in FIXED], late_label("arr_delay").cast("double").alias("label"))
    sums = [F.sum(c).alias(c) for c in SUMMED] + [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in PAIRS]
    per_month = rows.groupBy("month", "carrier").agg(F.count("*").alias("n"), *sums).checkpoint(eager=True)
    months = sorted(r["month"] for r in per_month.select("month").distinct().collect())  # bounded by the calendar
    later = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: m > F.col("month"))
    totals = ["n", *SUMMED, *[f"{a}*{b}" for a, b in PAIRS]]
    known = per_month.withColumn("month", F.explode(later)).groupBy("month", "carrier").agg(*[F.sum(f"`{c}`").alias(c) for c in totals])
    by_size = Window.partitionBy("month").orderBy(F.desc("n"), "carrier")
    known = known.withColumn("carrier_index", (F.row_number().over(by_size) - 1).cast("double")).checkpoint(eager=True)

    k = F.col("carrier_index")
    with_carrier = [F.sum(k * F.col("n")).alias("carrier_index"), F.sum(k * k * F.col("n")).alias("carrier_index*carrier_index")]
    with_carrier += [F.sum(k * F.col(c)).alias(f"carrier_index*{c}") for c in SUMMED]
    fits = known.groupBy("month").agg(F.count("*").alias("n_carriers"), *[F.sum(f"`{c}`").alias(c) for c in totals], *with_carrier).collect()
    models = [(r["month"], r["n"], float(r["n_carriers"]), *least_squares(r)) for r in fits]
    models = spark.createDataFrame(models, "month date, n_train long, n_carriers double, intercept double, weights array<double>")

    numbers = broadcast_if_small(known.select("month", "carrier", "carrier_index"))
    tested = rows.join(F.broadcast(models), "month").join(numbers, ["month", "carrier"], "left")
    tested = tested.withColumn("carrier_index", F.coalesce("carrier_index", "n_carriers"))
    score = sum((F.col(c) * F.col("weights")[i] for i, c in enumerate(FEATURE_COLUMNS)), F.col("intercept"))
    judged = tested.select("month", "n_train", F.col("label").cast("int").alias("label"), F.when(score > cut, 1).otherwise(0).alias("prediction"))
    cells = metrics.binary_metrics(judged, by=["month", "n_train"])
    n_test = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return cells.select(F.year("month").alias("year"), F.month("month").alias("month"), "n_train", n_test.alias("n_test"), ((F.col("tp") + F.col("fn")) / n_test).alias("late_rate"), "accuracy", "precision", "recall")
