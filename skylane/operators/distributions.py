"""Distributions of delays: histogram, counted scatter points, correlation, box
statistics and approximate quantiles and distinct counts.

These are the numbers behind the delay charts, computed as distributed
aggregates; only bin edges (two scalars) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def delay_histogram(df: DataFrame, column: str = "dep_delay", bins: int = 20) -> DataFrame:
    """Equal-width bins of ``column`` from its minimum to its maximum.

    Bins are half-open except the last, which also holds the maximum; empty bins
    are returned with ``n = 0``. A constant column is widened by 0.5 each way.
    No rows when the column has no non-NULL value.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    lo_hi = values.agg(F.min("x").alias("a"), F.max("x").alias("b")).first()
    if lo_hi is None or lo_hi["a"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    a, b = float(lo_hi["a"]), float(lo_hi["b"])
    if a == b:
        a, b = a - 0.5, b + 0.5
    width = b - a
    k = F.least(F.floor((F.col("x") - F.lit(a)) * F.lit(bins) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(k.alias("bin")).agg(F.count("*").alias("n"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # counts has at most ``bins`` rows whatever the data size, so it is safe to broadcast.
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(a) + F.col("bin") * F.lit(width) / F.lit(bins)).alias("lo"),
            (F.lit(a) + (F.col("bin") + 1) * F.lit(width) / F.lit(bins)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def delay_points_by_day(df: DataFrame) -> DataFrame:
    """Both day-of-month against delay scatters as counted points.

    Kind ``'dep'`` counts (day_of_month, dep_delay) and ``'arr'`` counts
    (day_of_month, arr_delay), each skipping NULL coordinates.
    """
    long = df.select(
        "day_of_month",
        F.explode(
            F.array(
                F.struct(F.lit("dep").alias("kind"), F.col("dep_delay").alias("delay")),
                F.struct(F.lit("arr").alias("kind"), F.col("arr_delay").alias("delay")),
            )
        ).alias("p"),
    ).select("p.kind", "day_of_month", "p.delay")
    return (
        long.where(F.col("day_of_month").isNotNull() & F.col("delay").isNotNull())
        .groupBy("kind", "day_of_month", "delay")
        .agg(F.count("*").alias("n"))
    )


def delay_pair_density(df: DataFrame, cell: int = 1) -> DataFrame:
    """Departure against arrival delay as counted grid cells of ``cell`` minutes."""
    complete = df.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    if cell == 1:
        keys = [F.col("dep_delay"), F.col("arr_delay")]
    else:
        keys = [
            (F.floor(F.col(c) / cell) * cell).cast("int").alias(c) for c in ("dep_delay", "arr_delay")
        ]
    return complete.groupBy(*keys).agg(F.count("*").alias("n"))


def delay_correlation(df: DataFrame, x: str = "dep_delay", y: str = "arr_delay") -> DataFrame:
    """Pearson correlation over complete pairs; NULL for n < 2 or zero variance."""
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return complete.agg(
        F.count("*").alias("n"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("pearson_r"),
    )


def box_stats(df: DataFrame, by: str = "carrier", column: str = "arr_delay") -> DataFrame:
    """Box-plot numbers per group: interpolated quartiles, whiskers, outliers.

    Values are counted per (group, value) first, so the exact percentiles,
    whiskers and outlier counts all work on one row per distinct value rather
    than on every flight; a carrier with a third of all rows costs no more than
    its number of distinct delays.
    """
    counted = (
        df.where(F.col(by).isNotNull() & F.col(column).isNotNull())
        .groupBy(by, column)
        .agg(F.count("*").alias("_c"))
    )
    quart = counted.groupBy(by).agg(
        F.sum("_c").cast("long").alias("n"),
        F.percentile(F.col(column), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_c")).alias("_q"),
    )
    quart = quart.select(
        by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ).withColumns(
        {
            "_lo_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    v = F.col(column).cast("double")
    whiskers = (
        counted.join(quart.select(by, "_lo_fence", "_hi_fence", "q1", "q3"), by)
        .groupBy(by)
        .agg(
            F.least(F.min(F.when(v >= F.col("_lo_fence"), v)), F.first("q1")).alias("whisker_lo"),
            F.greatest(F.max(F.when(v <= F.col("_hi_fence"), v)), F.first("q3")).alias("whisker_hi"),
        )
    )
    outliers = (
        counted.join(whiskers, by)
        .groupBy(by)
        .agg(
            F.sum(
                F.when((v < F.col("whisker_lo")) | (v > F.col("whisker_hi")), F.col("_c")).otherwise(0)
            ).cast("long").alias("n_outliers")
        )
    )
    return quart.join(whiskers, by).join(outliers, by).select(
        by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )


def approx_quantiles(
    df: DataFrame,
    by: str = "carrier",
    column: str = "arr_delay",
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with rank error at most ``1 / accuracy``.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory does not
    grow with the group's size. Each result is one of the group's values.
    """
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    q = F.percentile_approx(column, list(probabilities), accuracy)
    out = (
        df.where(F.col(by).isNotNull() & F.col(column).isNotNull())
        .groupBy(by)
        .agg(F.count("*").alias("n"), q.alias("_q"))
    )
    return out.select(by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_pairs(
    df: DataFrame, by: str = "carrier", a: str = "origin_airport_id", b: str = "dest_airport_id", lg_k: int = 14
) -> DataFrame:
    """Exact row count and approximate distinct (a, b) pairs per group.

    Each task builds a HyperLogLog sketch per group and only the sketches are
    shuffled. With ``lg_k = 14`` the relative standard error is about 0.8%, and
    small counts are kept exactly in the sketch's list mode.
    """
    pair = F.shiftleft(F.col(a).cast("long"), 32).bitwiseOR(F.col(b).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count("*").alias("n_flights"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), pair), lg_k)).alias("n_routes"),
        )
    )


def route_delay_quantiles(prepared: DataFrame, min_flights: int = 50) -> DataFrame:
    """Median and 90th percentile of arrival delay per route, each the delay of a flight.

    Only routes (origin, destination) with at least ``min_flights`` flights are
    kept. Flights are counted per route and delay first, so a busy hub route costs
    no more than its distinct delays.
    """
    route = ["origin_airport_id", "dest_airport_id"]
    counts = prepared.where(F.col("arr_delay").isNotNull()).groupBy(*route, "arr_delay").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*route).orderBy("arr_delay"))
    ranked = counts.select(*route, "arr_delay", up_to.alias("up_to"), F.sum("n").over(Window.partitionBy(*route)).alias("n_flights"))
    reached = lambda share: F.min(F.when(F.col("up_to") >= share * F.col("n_flights"), F.col("arr_delay")))
    return ranked.where(F.col("n_flights") >= min_flights).groupBy(*route, "n_flights").agg(reached(0.5).alias("p50"), reached(0.9).alias("p90"))
