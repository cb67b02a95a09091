"""How far newly delivered flights differ from those that stored models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import ratio

CATEGORIES = ["day_of_month", "day_of_week", "carrier", "origin_airport_id", "dest_airport_id"]
DELAYS = ["dep_delay", "arr_delay"]


def _value_counts(rows: DataFrame, name: str, other: str) -> DataFrame:
    """``feature, value`` with the number of ``rows`` that have the value, NULL included."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in [*CATEGORIES, *DELAYS]])
    counts = rows.select(F.explode(values).alias("v")).groupBy("v.feature", "v.value").agg(F.count("*").alias(name))
    return counts.withColumn(other, F.lit(0).cast("long"))


def delivered_flight_drift(flights: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per flight column: shares of NULL on both sides, share of delivered values that ``flights`` lacks, and ``shift``.

    ``shift`` runs from 0 (alike) to 1: for calendar fields, carrier and airports the total variation distance between the two
    distributions, for delays the largest gap between the shares of flights up to some minute. NULLs count only
    in their own shares. A share of nothing is NULL, and so is ``shift`` if a side has no value. Rows are counted per
    distinct value in the scan; all later steps see those counts alone.
    """
    both = _value_counts(flights, "old", "new").unionByName(_value_counts(delivered, "new", "old"))
    counts = both.groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint(eager=True)
    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(F.when(known, F.col("old"))).alias("old_known"),
        F.sum(F.when(known, F.col("new"))).alias("new_known"),
        F.sum(F.when(known & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("unseen"),
    )
    # One row per feature, seven in all.
    values = counts.where(known).join(F.broadcast(totals.select("feature", "old_known", "new_known")), "feature")
    gap = lambda old, new: F.abs(ratio(old, F.col("old_known")) - ratio(new, F.col("new_known")))
    categories = values.where(F.col("feature").isin(CATEGORIES)).groupBy("feature").agg((F.sum(gap(F.col("old"), F.col("new"))) / 2).alias("shift"))
    up_to = Window.partitionBy("feature").orderBy(F.col("value").cast("int"))
    delays = values.where(F.col("feature").isin(DELAYS)).select("feature", gap(F.sum("old").over(up_to), F.sum("new").over(up_to)).alias("gap"))
    shifts = categories.unionByName(delays.groupBy("feature").agg(F.max("gap").alias("shift")))
    features = flights.sparkSession.createDataFrame([(c,) for c in [*CATEGORIES, *DELAYS]], "feature string")
    return features.join(totals, "feature", "left").join(shifts, "feature", "left").select(
        "feature",
        (1 - ratio(F.coalesce("old_known", F.lit(0)), F.col("old_rows"))).alias("flights_null_share"),
        (1 - ratio(F.coalesce("new_known", F.lit(0)), F.col("new_rows"))).alias("delivered_null_share"),
        ratio(F.col("unseen"), F.col("new_known")).alias("unseen_share"),
        "shift",
    )
