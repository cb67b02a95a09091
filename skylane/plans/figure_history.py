"""Every version of the daily delay figures: what each daily run reported, and when later deliveries changed it.

A daily run at 00:00 UTC knows the deliveries that arrived before it. A delivery therefore counts from the next midnight
until a later one of the same file takes its place. Each recording decodes only deliveries that are new, keeps their sums per flight
date, and adds the figures that changed; what earlier recordings wrote stays as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import count_where, is_late, ratio
from skylane.operators.feed_reports import DAY_MICROS
from skylane.operators.joins import broadcast_if_small
from skylane.sources import feed as feedlib
from skylane.sources.store import TableStore

HISTORY_TABLE, SUMS_TABLE = "delay_figure_history", "delivered_delay_sums"
HISTORY_COLUMNS = ["flight_date", "run_date", "n_flights", "n_late", "avg_arr_delay"]
SUMS = ["n_flights", "n_late", "n_known", "delay"]
EPOCH = dt.date(1970, 1, 1)


def _delivery_sums(feed: DataFrame) -> DataFrame:
    """Sums per flight date of the deliveries in ``feed`` (with ``run_date``) that a daily run sees as their file's latest.

    Deliveries without a dated flight have one row with a NULL ``flight_date``: they still replace earlier ones.
    """
    seen = broadcast_if_small(feed.groupBy("file_name", "run_date").agg(F.max("received_at").alias("received_at")))
    typed = feedlib.typed_rows(feedlib.decode_lines(feed.drop("run_date").join(seen, feedlib.DELIVERY, "left_semi")))
    sums = typed.where(F.col("flight_date").isNotNull()).groupBy(*feedlib.DELIVERY, "flight_date")
    sums = sums.agg(F.count("*").alias("n_flights"), count_where(is_late("arr_delay")).alias("n_late"), F.count("arr_delay").alias("n_known"), F.coalesce(F.sum("arr_delay"), F.lit(0)).alias("delay"))
    return seen.join(sums, feedlib.DELIVERY, "left").select("file_name", "run_date", "flight_date", *SUMS)


def changed_figures(sums: DataFrame) -> DataFrame:
    """HISTORY_COLUMNS for each flight date and run whose figures are its first or differ from the run before."""
    later = Window.partitionBy("file_name").orderBy(F.unix_date("run_date")).rangeBetween(1, Window.unboundedFollowing)
    spans = sums.withColumn("replaced", F.min("run_date").over(later)).where(F.col("flight_date").isNotNull())
    step = lambda day, sign: F.struct(F.col(day).alias("run_date"), *[(F.col(c) * sign).alias(c) for c in SUMS])
    steps = spans.select("flight_date", F.explode(F.array(step("run_date", 1), step("replaced", -1))).alias("s")).select("flight_date", "s.*")
    steps = steps.where(F.col("run_date").isNotNull()).groupBy("flight_date", "run_date").agg(*[F.sum(c).alias(c) for c in SUMS])
    runs = Window.partitionBy("flight_date").orderBy("run_date")
    now = {c: F.sum(c).over(runs) for c in SUMS}
    figures = steps.select("flight_date", "run_date", now["n_flights"].alias("n_flights"), now["n_late"].alias("n_late"), ratio(now["delay"], now["n_known"]).alias("avg_arr_delay"))
    reported = F.struct("n_flights", "n_late", "avg_arr_delay")
    return figures.withColumn("before", F.lag(reported).over(runs)).where(~F.col("before").eqNullSafe(reported)).select(*HISTORY_COLUMNS)


def record_delay_figures(feed: DataFrame, store: TableStore, until: dt.date | None = None) -> DataFrame:
    """Record the daily runs up to that of ``until`` and return the whole stored history.

    Without ``until``, runs go on until all deliveries are known; a feed that still grows should name the last midnight passed.
    Recording again adds nothing. A flight date whose flights a redelivery removed is reported with 0 flights.
    """
    run_date = F.date_add(F.lit(EPOCH), (F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)) + 1).cast("int"))
    new = feed.withColumn("run_date", run_date)
    recorded = store.exists(HISTORY_TABLE)
    last = store.read_all(SUMS_TABLE).agg(F.max("run_date")).first()[0] if recorded else None
    if last is not None:
        new = new.where(F.col("run_date") > F.lit(last))
    if until is not None:
        new = new.where(F.col("run_date") <= F.lit(until))
    if recorded and new.isEmpty():
        return store.read_all(HISTORY_TABLE)
    versions = {SUMS_TABLE: store.write_version(_delivery_sums(new), SUMS_TABLE)}
    sums = store.read_version(SUMS_TABLE, versions[SUMS_TABLE])
    figures = changed_figures(store.read_all(SUMS_TABLE).unionByName(sums) if recorded else sums)
    if last is not None:
        figures = figures.where(F.col("run_date") > F.lit(last))
    versions[HISTORY_TABLE] = store.write_version(figures, HISTORY_TABLE)
    store.commit_all(versions)
    return store.read_all(HISTORY_TABLE)
