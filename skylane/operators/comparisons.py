"""Fair comparisons: carriers on the same routes, and how much each factor says about delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import carrier_normal_form, ratio
from skylane.sources.schemas import FEATURE_INPUTS

ROUTE = ["origin_airport_id", "dest_airport_id"]


def carrier_delay_like_for_like(prepared: DataFrame) -> DataFrame:
    """Each carrier's mean arrival delay next to that of other carriers on the routes it flies.

    A flight is comparable when another carrier has flights on its route; its peer mean is the mean delay of all of
    those. Flights are summed per route and carrier first, so a route's peers come from its few sums, not from its flights.
    The three means are NULL for a carrier without comparable flights. Variants of a carrier code count as one.
    """
    rows = prepared.where(F.col("carrier").isNotNull()).select(carrier_normal_form("carrier").alias("carrier"), *ROUTE, "arr_delay")
    own = rows.groupBy(*ROUTE, "carrier").agg(F.count("*").alias("n"), F.sum("arr_delay").alias("s"))
    route = Window.partitionBy(*ROUTE)
    peers = own.withColumn("peer_n", F.sum("n").over(route) - F.col("n")).withColumn("peer_s", F.sum("s").over(route) - F.col("s"))
    shared = F.col("peer_n") > 0
    sums = peers.groupBy("carrier").agg(
        F.sum("n").alias("n_flights"),
        F.coalesce(F.sum(F.when(shared, F.col("n"))), F.lit(0)).alias("n_comparable"),
        F.sum(F.when(shared, F.col("s"))).alias("own"),
        F.sum(F.when(shared, F.col("n") * ratio(F.col("peer_s"), F.col("peer_n")))).alias("peer"),
    )
    means = sums.select(
        "carrier", "n_flights", "n_comparable", ratio(F.col("own"), F.col("n_comparable")).alias("avg_arr_delay"), ratio(F.col("peer"), F.col("n_comparable")).alias("peer_avg_arr_delay")
    )
    return means.withColumn("excess_delay", F.col("avg_arr_delay") - F.col("peer_avg_arr_delay"))


def delay_factor_strength(flights: DataFrame) -> DataFrame:
    """Share of the variance of arrival delay that lies between the groups of each model input, one row per input.

    One scan counts and sums the delays per value of all six inputs. ``adjusted`` takes off what many small groups explain by
    chance. Both are NULL when delays don't vary, and ``adjusted`` also when every row is a group of its own.
    """
    complete = flights.where(" AND ".join(f"{c} IS NOT NULL" for c in [*FEATURE_INPUTS, "arr_delay"]))
    values = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("value")) for c in FEATURE_INPUTS])
    delay = F.col("arr_delay").cast("double")
    groups = complete.select(F.explode(values).alias("g"), delay.alias("d")).groupBy("g.factor", "g.value")
    groups = groups.agg(F.count("*").alias("n"), F.sum("d").alias("s"), F.sum(F.col("d") * F.col("d")).alias("q"), F.min("d").alias("low"), F.max("d").alias("high"))
    total = groups.groupBy("factor").agg(
        F.count("*").alias("n_groups"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"), F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between"), (F.min("low") < F.max("high")).alias("varies")
    )
    mean_part = F.col("s") * F.col("s") / F.col("n")
    explained = F.when(F.col("varies"), ratio(F.col("between") - mean_part, F.col("q") - mean_part))
    factors = flights.sparkSession.createDataFrame([(c,) for c in FEATURE_INPUTS], "factor string")
    found = factors.join(total, "factor", "left").withColumn("explained", explained)
    return found.select("factor", F.coalesce("n_groups", F.lit(0)).alias("n_groups"), "explained", (1 - (1 - F.col("explained")) * ratio(F.col("n") - 1, F.col("n") - F.col("n_groups"))).alias("adjusted"))
