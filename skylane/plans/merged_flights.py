"""The flight table with delivered flights merged in.

Each run takes the deliveries that are newer than those it knows and replaces their files' entries in the
``support`` table, which says which files' latest delivery holds each delivered row. Rows that no file supports
any more are thereby withdrawn. The three tables of a run become current together, so a stop leaves the earlier
ones in place and a rerun gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.operators.joins import broadcast_if_small
from skylane.sources import feed as feedlib
from skylane.sources.schemas import FLIGHT_COLUMNS
from skylane.sources.store import TableStore

MERGED_TABLE, SUPPORT_TABLE, FILES_TABLE = "merged_flights", "delivered_flight_support", "merged_files"


def _without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Each distinct row of ``rows`` that equals none of ``others``, NULL equal to NULL.

    One count over both moves each distinct row once and sorts nothing, unlike an anti join on all columns.
    """
    both = rows.withColumn("other_", F.lit(False)).unionByName(others.withColumn("other_", F.lit(True)))
    return both.groupBy(*FLIGHT_COLUMNS).agg(F.bool_or("other_").alias("other_")).where("NOT other_").drop("other_")


def merge_delivered_flights(flights: DataFrame, feed: DataFrame, store: TableStore) -> DataFrame:
    """Merge the deliveries in ``feed`` into ``flights`` and return the stored table.

    It holds every row of ``flights`` and one copy of each distinct delivered row that equals none of them. ``feed`` may hold
    all deliveries or only new ones, each with all its lines. A later delivery of a file replaces the earlier one;
    the result depends only on ``flights`` and the latest delivery of each file, not on the runs they came in.
    """
    latest = feedlib.latest_deliveries(feed)
    merged_before = store.exists(FILES_TABLE)
    if merged_before:
        known = store.read(FILES_TABLE)
        latest = latest.join(known.withColumnRenamed("received_at", "known_at"), "file_name", "left").where("known_at IS NULL OR received_at > known_at").drop("known_at")
    news = store.read_version("new_files", store.write_version(latest, "new_files"))
    lines = feed.join(broadcast_if_small(news), feedlib.DELIVERY, "left_semi")
    support = feedlib.typed_rows(feedlib.decode_lines(lines)).select(*FLIGHT_COLUMNS, "file_name").distinct()
    files = news
    if merged_before:
        replaced = broadcast_if_small(news.select("file_name"))
        support = support.unionByName(store.read(SUPPORT_TABLE).join(replaced, "file_name", "left_anti"))
        files = files.unionByName(known.join(replaced, "file_name", "left_anti"))
    versions = {SUPPORT_TABLE: store.write_version(support, SUPPORT_TABLE), FILES_TABLE: store.write_version(files, FILES_TABLE)}
    delivered = store.read_version(SUPPORT_TABLE, versions[SUPPORT_TABLE]).select(*FLIGHT_COLUMNS)
    flights = flights.select(*FLIGHT_COLUMNS)
    versions[MERGED_TABLE] = store.write_version(flights.unionByName(_without(delivered, flights)), MERGED_TABLE)
    store.commit_all(versions)
    return store.read(MERGED_TABLE)
