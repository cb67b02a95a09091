"""Audits of the delivered flight files: per-delivery counts, redelivery diffs,
late arrivals and carrier mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import count_where
from skylane.operators.joins import broadcast_if_small
from skylane.sources import feed as feedlib
from skylane.sources.schemas import CSV_HEADER_LINE, FLIGHT_COLUMNS


DAY_MICROS = 86_400_000_000


def utc_midnight_micros(date: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of ``date``, whatever the
    session time zone."""
    return F.unix_date(date).cast("long") * F.lit(DAY_MICROS)


def file_audit(feed: DataFrame) -> DataFrame:
    """One row per delivery, superseded ones included.

    Counts lines, detects the header on line 1, counts valid and rejected lines
    under the decoding rules applied to that delivery alone, flags deliveries
    that a later one of the same file replaces, and measures how many whole
    hours after the end of the file's date the delivery arrived.
    """
    decoded = feedlib.decode_lines(feed)
    per_delivery = decoded.groupBy(*feedlib.DELIVERY).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, feedlib.clean_line(F.col("line"), F.col("line_no")) == CSV_HEADER_LINE)),
            F.lit(False),
        ).alias("has_header"),
        count_where(F.col("kind") == "valid").alias("n_valid"),
        count_where(F.col("kind") == "rejected").alias("n_rejected"),
    )
    latest = feedlib.latest_deliveries(feed).withColumnRenamed("received_at", "_latest")
    end_of_day = utc_midnight_micros(F.date_add(F.col("file_date"), 1))
    return (
        per_delivery.join(latest, "file_name")
        .withColumn("superseded", F.col("received_at") < F.col("_latest"))
        .withColumn("file_date", feedlib.file_date(F.col("file_name")))
        .withColumn(
            "lag_hours",
            F.floor((F.unix_micros("received_at") - end_of_day) / F.lit(3_600_000_000)).cast("long"),
        )
        .select("file_name", "received_at", "n_lines", "has_header", "n_valid", "n_rejected", "superseded", "file_date", "lag_hours")
    )


def redelivery_changes(feed: DataFrame) -> DataFrame:
    """For files delivered more than once: what the latest delivery changed.

    The latest delivery L and the one before it P are decoded alone and their
    valid rows matched by line number: changed (valid in both, values differ,
    NULL equal to NULL), removed (valid in P only) and added (valid in L only).
    Only one row per delivery is ranked by the window, never the lines.
    """
    ranked = feedlib.deliveries(feed).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("file_name").orderBy(F.col("received_at").desc()))
    ).withColumn("n_deliveries", F.count("*").over(Window.partitionBy("file_name")))
    pairs = ranked.where((F.col("n_deliveries") >= 2) & (F.col("_rank") <= 2))
    lines = feed.join(broadcast_if_small(pairs.select(*feedlib.DELIVERY, "_rank")), feedlib.DELIVERY)
    decoded = feedlib.decode_lines(lines).where(F.col("kind") == "valid")
    vals = F.struct(*FLIGHT_COLUMNS)
    side = lambda rank: F.max(F.when(F.col("_rank") == rank, vals))
    both = decoded.groupBy("file_name", "line_no").agg(side(1).alias("l"), side(2).alias("p"))
    diff = both.groupBy("file_name").agg(
        count_where(F.col("l").isNotNull() & F.col("p").isNotNull() & ~F.col("l").eqNullSafe(F.col("p"))).alias("n_changed"),
        count_where(F.col("l").isNull() & F.col("p").isNotNull()).alias("n_removed"),
        count_where(F.col("l").isNotNull() & F.col("p").isNull()).alias("n_added"),
    )
    times = pairs.groupBy("file_name").agg(
        F.first("n_deliveries").cast("long").alias("n_deliveries"),
        F.max(F.when(F.col("_rank") == 2, F.col("received_at"))).alias("prev_received_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("received_at"))).alias("last_received_at"),
    )
    return times.join(diff, "file_name", "left").select(
        "file_name",
        "n_deliveries",
        "prev_received_at",
        "last_received_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_changed", "n_removed", "n_added")],
    )


def late_delivery_days(typed: DataFrame) -> DataFrame:
    """Per flight date: rows, rows arriving too late for that date's daily run
    (at or after 00:00 UTC two days later) and the largest whole-day lag."""
    day_start = utc_midnight_micros(F.col("flight_date"))
    arrived = F.unix_micros("received_at")
    lag_days = F.floor((arrived - day_start) / F.lit(DAY_MICROS)).cast("int")
    late = arrived >= day_start + F.lit(2 * DAY_MICROS)
    return (
        typed.where(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(F.count("*").alias("n_rows"), count_where(late).alias("n_late"), F.max(lag_days).alias("max_lag_days"))
    )


def carrier_mismatch(typed: DataFrame) -> DataFrame:
    """Typed rows whose carrier is NULL or, upper-cased, differs from their file's carrier."""
    fc = feedlib.file_carrier(F.col("file_name"))
    return typed.where(F.col("carrier").isNull() | (F.upper(F.col("carrier")) != fc)).select(
        "file_name", "line_no", "carrier", fc.alias("file_carrier")
    )


def delivery_latency_by_carrier(feed: DataFrame) -> DataFrame:
    """Per carrier named by the files: deliveries, redelivered ones and how late
    they arrive, in whole hours after the end of the file's date.

    Works on one row per delivery (a two-column aggregate of the lines), so the
    quantiles are exact and cheap: median and 90th percentile interpolated, and
    the largest lag.
    """
    per_delivery = feedlib.deliveries(feed).select("file_name", "received_at")
    latest = feedlib.latest_deliveries(feed).withColumnRenamed("received_at", "_latest")
    lag = F.floor(
        (F.unix_micros("received_at") - utc_midnight_micros(F.date_add(feedlib.file_date(F.col("file_name")), 1)))
        / F.lit(3_600_000_000)
    ).cast("long")
    rows = per_delivery.join(latest, "file_name").select(
        feedlib.file_carrier(F.col("file_name")).alias("file_carrier"),
        (F.col("received_at") < F.col("_latest")).alias("superseded"),
        lag.alias("lag_hours"),
    )
    return rows.groupBy("file_carrier").agg(
        F.count("*").alias("n_deliveries"),
        count_where(F.col("superseded")).alias("n_superseded"),
        F.percentile("lag_hours", 0.5).alias("median_lag_hours"),
        F.percentile("lag_hours", 0.9).alias("p90_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
    )
