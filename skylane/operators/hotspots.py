"""Where late arrivals concentrate: groups of flights that are late more often than every wider group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.columns import carrier_normal_form, count_where, is_late, ratio
from skylane.operators.joins import broadcast_if_small

DIMENSIONS = ["carrier", "origin_airport_id", "dest_airport_id", "day_of_week"]
ALL_OPEN = 2 ** len(DIMENSIONS) - 1


def _segment(open_mask: int) -> Column:
    """Identity of the segment that leaves the dimensions in ``open_mask`` open; the first dimension has the highest bit."""
    bits = {c: 1 << (len(DIMENSIONS) - 1 - i) for i, c in enumerate(DIMENSIONS)}
    return F.struct(F.lit(open_mask).alias("open"), *[(F.lit(None) if open_mask & bit else F.col(c)).cast("string").alias(c) for c, bit in bits.items()])


def late_arrival_hotspots(prepared: DataFrame, min_flights: int = 100) -> DataFrame:
    """Segments of at least ``min_flights`` flights whose late share is above that of each wider segment.

    A segment fixes one to four of DIMENSIONS (NULL in the others); a wider one fixes only some of the same values, down to none.
    ``wider_rate`` is the highest late share among these and ``strength`` the lead over it in standard errors. Wider
    segments have at least as many flights, so small segments are dropped before any are compared.
    """
    flown = prepared.where(F.col("carrier").isNotNull()).withColumn("carrier", carrier_normal_form("carrier"))
    sums = flown.groupBy(*DIMENSIONS).agg(F.count("*").alias("n"), count_where(is_late("arr_delay")).alias("late"))
    segments = sums.cube(*DIMENSIONS).agg(F.grouping_id().cast("int").alias("open"), F.sum("n").alias("n_flights"), F.sum("late").alias("n_late"))
    segments = segments.where(F.col("n_flights") >= min_flights).withColumn("late_rate", ratio(F.col("n_late"), F.col("n_flights"))).checkpoint(eager=True)

    own = F.coalesce(*[F.when(F.col("open") == m, _segment(m)) for m in range(ALL_OPEN + 1)])
    wider = F.array_compact(F.array(*[F.when((F.col("open").bitwiseAND(F.lit(m)) == F.col("open")) & (F.col("open") != m), _segment(m)) for m in range(ALL_OPEN + 1)]))
    rates = segments.select(own.alias("wider"), F.col("late_rate").alias("rate"))
    pairs = segments.select(own.alias("segment"), F.explode(wider).alias("wider")).join(broadcast_if_small(rates), "wider")
    highest = pairs.groupBy("segment").agg(F.max("rate").alias("wider_rate"))
    found = segments.withColumn("segment", own).join(highest, "segment").where("late_rate > wider_rate")
    spread = F.sqrt(F.col("wider_rate") * (1 - F.col("wider_rate")) / F.col("n_flights"))
    return found.select(*DIMENSIONS, "n_flights", "n_late", "late_rate", "wider_rate", ((F.col("late_rate") - F.col("wider_rate")) / spread).alias("strength"))
