"""Classification metrics over scored rows: confusion cells, ratios, ROC and AUC.

Scored rows have a 0/1 ``label``, a double ``score`` and, once thresholded, a
0/1 ``prediction``. Cells are counted in one pass with partial aggregation.
The exact AUC and the ROC curve need running totals over sorted scores; those
are computed over the distinct scores with a bucketed prefix sum, so no step
sorts the whole table in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import count_where, late_label, ratio

# Distinct scores per bucket of the prefix sum; a bucket is one window task.
ROWS_PER_BUCKET = 1_000_000


def delay_score_rows(flights: DataFrame, minutes_per_unit: float = 30.0, keep: Sequence[str] = ()) -> DataFrame:
    """A stand-in score from the departure delay, with the late-arrival label.

    Rows with a NULL departure delay are left out; ``score = dep_delay / 30``,
    ``label`` is 1 when the arrival delay is above 15 (NULL counts as 0).
    """
    return flights.where(F.col("dep_delay").isNotNull()).select(
        *keep,
        late_label("arr_delay").alias("label"),
        (F.col("dep_delay").cast("double") / F.lit(minutes_per_unit)).alias("score"),
    )


def threshold_scores(df: DataFrame, cut: float = 0.5, score_col: str = "score") -> DataFrame:
    """``prediction`` is 1 when the score is strictly above ``cut``, else 0."""
    return df.withColumn("prediction", F.when(F.col(score_col) > F.lit(cut), 1).otherwise(0))


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count per observed (label, prediction) pair."""
    return df.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def confusion_cells(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn with 1 as the positive class; an empty cell is 0."""
    lab, pred = F.col("label"), F.col("prediction")
    cells = [
        count_where((lab == 1) & (pred == 1)).alias("tp"),
        count_where((lab == 0) & (pred == 1)).alias("fp"),
        count_where((lab == 1) & (pred == 0)).alias("fn"),
        count_where((lab == 0) & (pred == 0)).alias("tn"),
    ]
    return df.groupBy(*by).agg(*cells) if by else df.agg(*cells)


def binary_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cells plus accuracy, precision and recall; a ratio over 0 is NULL."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return confusion_cells(df, by).select(
        *by,
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label; NULL with no rows."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def exclusive_prefix_sums(df: DataFrame, order_col: str, cols: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<c>_below``: the sum of ``c`` over rows with a smaller ``order_col``.

    ``df`` must hold each ``order_col`` value once (it is an aggregate by it).
    The values are cut into buckets at approximate quantiles (a binary search
    per value with MLlib's ``Bucketizer``); each bucket's
    running sums come from a window partitioned by bucket, and the totals of
    earlier buckets (one number per bucket, a bounded table) are broadcast and
    added. Returns the table and the column totals.
    """
    spark = df.sparkSession
    df = df.checkpoint(eager=True)
    n = df.count()
    n_buckets = math.ceil(n / ROWS_PER_BUCKET) + 1
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted({float(b) for b in df.agg(F.percentile_approx(order_col, probs, 10 * n_buckets)).first()[0] or []} - {-math.inf, math.inf})
    splits = [-math.inf, *(bounds or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket_d")
    bucketed = bucketizer.transform(df.withColumn(order_col, F.col(order_col).cast("double")))
    bucketed = bucketed.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d")
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in cols]).collect()
    totals = sorted(totals, key=lambda r: r["_bucket"])
    running = {c: 0 for c in cols}
    offsets = []
    for r in totals:
        offsets.append((r["_bucket"], *[running[c] for c in cols]))
        for c in cols:
            running[c] += r[c] or 0
    offset_df = spark.createDataFrame(offsets, ["_bucket", *[f"_off_{c}" for c in cols]]) if offsets else None
    w = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.withColumns({f"_in_{c}": F.coalesce(F.sum(c).over(w), F.lit(0)) for c in cols})
    if offset_df is not None:
        # One row per ROWS_PER_BUCKET distinct values.
        out = out.join(F.broadcast(offset_df), "_bucket")
    else:
        out = out.withColumns({f"_off_{c}": F.lit(0) for c in cols})
    out = out.select(*df.columns, *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).cast("long").alias(f"{c}_below") for c in cols])
    return out, {c: int(running[c]) for c in cols}


def _score_counts(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    lab = F.col(label_col)
    # A score that is NULL or NaN has no place in the order and is left out.
    return df.where(F.col(score_col).isNotNull() & ~F.isnan(F.col(score_col).cast("double"))).groupBy(F.col(score_col).alias("score")).agg(
        count_where(lab == 1).alias("pos"), count_where(lab != 1).alias("neg"), F.count("*").alias("rows")
    )


def roc_auc(df: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Exact area under the ROC curve; equal scores count one half.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2),
    divided by (positives * negatives). NULL when either class is absent.
    """
    spark = df.sparkSession
    prefixed, totals = exclusive_prefix_sums(_score_counts(df, score_col, label_col), "score", ["pos", "neg"])
    p, q = totals["pos"], totals["neg"]
    if p == 0 or q == 0:
        return spark.createDataFrame([(None,)], "auc double")
    num = prefixed.agg(F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("s"))
    return num.select((F.col("s") / F.lit(float(p) * float(q))).alias("auc"))


def roc_auc_value(df: DataFrame, score_col: str = "score", label_col: str = "label") -> float | None:
    return roc_auc(df, score_col, label_col).first()["auc"]


def score_summary(df: DataFrame, values: dict[str, Column], score_col: str = "score", label_col: str = "label") -> dict[str, float | None]:
    """``auc`` as in ``roc_auc``, and ``values``, all from one pass over ``df``.

    ``values`` are aggregates over the distinct scores: ``score`` with its number of positive (``pos``) and other (``neg``) rows.
    """
    prefixed, totals = exclusive_prefix_sums(_score_counts(df, score_col, label_col), "score", ["neg"])
    area = F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0))
    auc = ratio(area, F.sum("pos").cast("double") * F.lit(float(totals["neg"])))
    return prefixed.agg(auc.alias("auc"), *[v.alias(name) for name, v in values.items()]).first().asDict()


def roc_auc_binned(df: DataFrame, score_col: str = "score", label_col: str = "label", num_bins: int = 1000) -> DataFrame:
    """AUC as MLlib's evaluator computes it by default, on about ``num_bins`` score bins."""
    spark = df.sparkSession
    counts = df.agg(
        count_where(F.col(label_col) == 1).alias("p"), count_where(F.col(label_col) == 0).alias("q")
    ).first()
    if counts["p"] == 0 or counts["q"] == 0:
        return spark.createDataFrame([(None,)], "auc double")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=num_bins
    )
    scored = df.select(F.col(score_col).cast("double").alias(score_col), F.col(label_col).cast("double").alias(label_col))
    return spark.createDataFrame([(float(evaluator.evaluate(scored)),)], "auc double")


def roc_curve(df: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """One ROC point per distinct score threshold t, counting rows with score >= t."""
    prefixed, totals = exclusive_prefix_sums(_score_counts(df, score_col, label_col), "score", ["pos", "neg", "rows"])
    p, q, n = totals["pos"], totals["neg"], totals["rows"]
    return prefixed.select(
        F.col("score").alias("threshold"),
        (F.lit(n) - F.col("rows_below")).cast("long").alias("n_at_or_above"),
        ratio(F.lit(p) - F.col("pos_below"), F.lit(p)).alias("tpr"),
        ratio(F.lit(q) - F.col("neg_below"), F.lit(q)).alias("fpr"),
    )
