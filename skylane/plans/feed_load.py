"""Loading the delivered flight files: one-shot batch ingest and run-by-run loads.

The incremental load is append-only. Every run writes its decoded lines (typed
rows and rejected lines with their reasons) and the deliveries it saw into
folders named by a fresh run id, and only then appends one row to the run log. A line is known by its
file, arrival time and line number, and each such line counts once: a delivery may reach several
runs in parts, and two runs may load the same lines. The current table is the lines of each file's latest
loaded delivery. New work is whatever the feed has beyond the lines recorded as loaded, however late
it appears. A run stopped at any point leaves no committed trace, and no file is ever deleted or overwritten.

Left alone, the log grows with every delivery ever loaded, superseded ones
included, and so does every read of the views. ``compact`` merges runs of similar size
into one that names the batches it replaces; once it is committed,
readers skip the replaced runs' folders by partition pruning. Large runs stay as they are
until the smaller ones add up to a good part of their size, so a line is rewritten only a few times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.operators.joins import broadcast_if_small
from skylane.plans import preparation
from skylane.sources import feed as feedlib
from skylane.sources.schemas import FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from skylane.sources.store import TableStore, new_version

FLIGHT_ROWS_TABLE = "flight_rows"
DECODED_TABLE = "decoded_lines"
QUARANTINE_TABLE = "quarantine"
FEED_PREPARED_TABLE = "feed_prepared_flights"


def run_batch_ingest(feed: DataFrame, store: TableStore) -> DataFrame:
    """Decode the latest delivery of every file; store typed rows and rejected lines.

    Lines are decoded once into the ``decoded_lines`` table; the typed rows and
    the quarantine are then cheap filters over those files. Returns the stored
    typed rows.
    """
    store.replace(feedlib.decode_lines(feedlib.latest_lines(feed)), DECODED_TABLE)
    decoded = store.read(DECODED_TABLE)
    store.replace(feedlib.rejected_lines(decoded), QUARANTINE_TABLE)
    store.replace(feedlib.typed_rows(decoded), FLIGHT_ROWS_TABLE)
    return store.read(FLIGHT_ROWS_TABLE)


def run_feed_preparation(feed: DataFrame, airports: DataFrame, store: TableStore) -> DataFrame:
    """The preparation job fed from delivered files instead of the flight table.

    Typed rows of the latest deliveries (bad lines quarantined) lose their file
    columns and go through ``prepare_flights``; a line repeated in a file counts
    once. The cleaned table replaces any earlier copy.
    """
    rows = run_batch_ingest(feed, store).select(*FLIGHT_COLUMNS)
    store.replace(preparation.prepare_flights(rows, airports), FEED_PREPARED_TABLE)
    return store.read(FEED_PREPARED_TABLE)


def run_cutoffs(feed: DataFrame, every_days: int = 91) -> list[dt.datetime]:
    """Cut-off times for scheduled runs, every ``every_days`` days across the
    feed's arrival span (each run loads what arrived up to its cut-off).

    Only the earliest and latest arrival times reach the driver.
    """
    span = feed.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if span["lo"] is None:
        return []
    start = dt.datetime.combine(span["lo"].date(), dt.time()) + dt.timedelta(days=every_days)
    cutoffs = []
    while start < span["hi"]:
        cutoffs.append(start)
        start += dt.timedelta(days=every_days)
    return cutoffs


LINE_KEY = [*feedlib.DELIVERY, "line_no"]
# A run is merged with all smaller ones if it is at most this many times as large as they are together.
MERGE_RATIO = 2
# Runs of so few lines fill no file; they are always merged.
SMALL_RUN = 1_000_000

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("high_water", T.TimestampType(), True),
        T.StructField("n_deliveries", T.LongType(), False),
    ]
)


def daily_partials(typed: DataFrame) -> DataFrame:
    """Per delivery and (flight_date, carrier): row count, late rows and arrival sums.

    Combining these over current deliveries gives the daily carrier summary
    without re-reading rows; a delivery's partials are small (one file is one
    carrier and date), so redelivery only swaps a few rows.
    """
    return (
        typed.where(F.col("flight_date").isNotNull() & F.col("carrier").isNotNull())
        .groupBy(*feedlib.DELIVERY, "flight_date", "carrier")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("arr_delay") > 15).cast("long").alias("n_late"),
            F.sum("arr_delay").cast("long").alias("sum_arr"),
            F.count("arr_delay").alias("n_arr"),
        )
    )


class IncrementalFeedLoad:
    """Run-by-run load of delivered files into a persistent, replace-by-file table."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def _path(self, name: str, run_id: str | None = None) -> str:
        base = f"{self.store.root}/{name}"
        return base if run_id is None else f"{base}/run_id={run_id}"

    def committed_runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self._path("_runs"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
            raise

    def unloaded(self, feed: DataFrame) -> DataFrame:
        """Feed lines that no included run has loaded.

        Line counts and marks of the deliveries tell most apart; lines are compared only for
        deliveries of which a run holds other lines than the feed.
        """
        runs = self.included_runs()
        loaded = self._loaded(runs)
        if loaded is None:
            return feed
        known = loaded.select(*feedlib.DELIVERY, F.struct("n_lines", "line_mark").alias("known"))
        there = feedlib.deliveries(feed).join(known, feedlib.DELIVERY, "left")
        changed = there.where(~F.col("known").eqNullSafe(F.struct("n_lines", "line_mark"))).select(*feedlib.DELIVERY, F.col("known").isNotNull().alias("partly")).checkpoint(eager=True)
        new = feed.join(broadcast_if_small(changed.select(*feedlib.DELIVERY)), feedlib.DELIVERY, "left_semi")
        partly = changed.where("partly").select(*feedlib.DELIVERY)
        if partly.isEmpty():
            return new
        seen = self._committed("lines", runs).select(*LINE_KEY).join(broadcast_if_small(partly), feedlib.DELIVERY, "left_semi")
        return new.join(seen, LINE_KEY, "left_anti")

    def stage(self, feed: DataFrame, until: dt.datetime | None = None) -> tuple[str, dict] | None:
        """Decode and write one run's deliveries without committing the run.

        Takes lines not loaded yet, received at or before ``until`` if given.
        Returns the run id and its summary, or None when there is nothing new.
        """
        new = self.unloaded(feed if until is None else feed.where(F.col("received_at") <= F.lit(until)))
        if new.isEmpty():
            return None
        run_id = new_version()
        return run_id, self.write_run(new, run_id, batch_id=run_id)

    def write_run(self, new: DataFrame, run_id: str, batch_id: str) -> dict:
        """Write one run's deliveries, decoded lines and per-delivery daily carrier
        partial sums into folders of ``run_id``; nothing is visible until
        ``commit``. Lines are decoded once; rows and rejected lines are filters
        over the decoded files."""
        feedlib.deliveries(new).write.mode("errorifexists").parquet(self._path("deliveries", run_id))
        feedlib.decode_lines(new).withColumn("loaded_by", F.lit(run_id)).write.mode("errorifexists").parquet(self._path("lines", run_id))
        decoded = self.spark.read.parquet(self._path("lines", run_id))
        daily_partials(feedlib.typed_rows(decoded)).write.mode("errorifexists").parquet(self._path("partials", run_id))
        written = self.spark.read.parquet(self._path("deliveries", run_id))
        hi = written.agg(F.count("*").alias("n"), F.max("received_at").alias("hi")).first()
        return {"batch_id": batch_id, "high_water": hi["hi"], "n_deliveries": int(hi["n"])}

    def commit(self, run_id: str, summary: dict) -> None:
        """Append the run to the run log, making its rows part of the table."""
        row = [(run_id, summary["batch_id"], summary["high_water"], summary["n_deliveries"])]
        self.spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._path("_runs"))

    def run(self, feed: DataFrame, until: dt.datetime | None = None) -> str | None:
        """Stage and commit one run; returns its id, or None when nothing was new."""
        staged = self.stage(feed, until)
        if staged is None:
            return None
        self.commit(*staged)
        return staged[0]

    def _replaced_batches(self) -> DataFrame | None:
        """Batch ids replaced by committed compactions."""
        try:
            replaced = self.spark.read.option("basePath", self._path("replaced")).parquet(self._path("replaced"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        committed = self.committed_runs().select("run_id")
        return replaced.join(committed, "run_id", "left_semi").select("batch_id").distinct()

    def included_runs(self) -> list[str]:
        """Ids of the runs the views read: the latest run of every committed
        batch (a replayed stream batch counts once), less the batches that a
        committed compaction replaced.

        One id per run reaches the driver; compaction keeps the list short.
        """
        runs = self.committed_runs().groupBy("batch_id").agg(F.max("run_id").alias("run_id"))
        replaced = self._replaced_batches()
        if replaced is not None:
            runs = runs.join(replaced, "batch_id", "left_anti")
        return sorted(r["run_id"] for r in runs.select("run_id").collect())

    def _committed(self, name: str, runs: list[str] | None = None) -> DataFrame | None:
        """Data of the included runs (``runs``, or looked up). Only their
        folders are listed and read; replaced runs' folders are never touched."""
        runs = self.included_runs() if runs is None else runs
        if not runs:
            return None
        paths = [self._path(name, r) for r in runs]
        data = self.spark.read.option("basePath", self._path(name)).parquet(*paths)
        return data.where(F.col("run_id").isin(runs))

    def _loaded(self, runs: list[str]) -> DataFrame | None:
        """Per loaded delivery its distinct lines' number and mark, and ``n_runs``, the runs that hold some."""
        deliveries = self._committed("deliveries", runs)
        if deliveries is None:
            return None
        known = deliveries.groupBy(*feedlib.DELIVERY).agg(F.max("n_lines").alias("n_lines"), F.max("line_mark").alias("line_mark"), F.count("*").alias("n_runs"))
        shared = known.where("n_runs > 1").select(*feedlib.DELIVERY, "n_runs")
        counted = feedlib.deliveries(self._committed("lines", runs).join(broadcast_if_small(shared), feedlib.DELIVERY, "left_semi"))
        return known.where("n_runs = 1").unionByName(counted.join(shared, feedlib.DELIVERY))

    def _latest(self, runs: list[str]) -> DataFrame:
        """``file_name, received_at, n_runs`` of the latest loaded delivery of each file."""
        deliveries = self._committed("deliveries", runs).groupBy(*feedlib.DELIVERY).agg(F.count("*").alias("n_runs"))
        latest = deliveries.groupBy("file_name").agg(F.max(F.struct("received_at", "n_runs")).alias("_d"))
        return broadcast_if_small(latest.select("file_name", "_d.received_at", "_d.n_runs"))

    def _latest_lines(self, runs: list[str], shared_only: bool = False) -> DataFrame:
        """Each line of the latest deliveries once; only deliveries that several runs hold are shuffled for it."""
        lines = self._committed("lines", runs).drop("run_id").join(self._latest(runs), feedlib.DELIVERY)
        shared = _each_once(lines.where("n_runs > 1"))
        return (shared if shared_only else lines.where("n_runs = 1").unionByName(shared)).drop("n_runs")

    def current(self) -> DataFrame:
        """Typed rows of the latest loaded delivery of every file."""
        runs = self.included_runs()
        if not runs:
            return self.spark.createDataFrame([], _typed_schema())
        return feedlib.typed_rows(self._latest_lines(runs))

    def _similar_runs(self, runs: list[str], small_run: int) -> list[str]:
        """The most runs that are worth merging: all up to ``small_run`` lines or a size that the smaller ones together nearly reach."""
        counts = self._committed("lines", runs).groupBy("run_id").count().collect()  # one row per run
        sizes = {run: 0 for run in runs} | {r["run_id"]: r["count"] for r in counts}
        ordered, total, worth = sorted(runs, key=lambda run: (sizes[run], run)), 0, 0
        for i, run in enumerate(ordered):
            if i and sizes[run] <= max(MERGE_RATIO * total, small_run):
                worth = i + 1
            total += sizes[run]
        return ordered[:worth]

    def compact(self, small_run: int = SMALL_RUN) -> str | None:
        """Merge small runs and those of similar size into one, and commit it in place of
        them; returns its id, or None when no runs are worth merging
        (or another compaction committed meanwhile).

        A superseded delivery that lies wholly in the merged runs keeps only its rejected
        lines, for the quarantine, and its record, so that it isn't loaded again.
        The new run names the batches it replaces, so a stream batch replayed later still
        counts once; runs committed while it works are not replaced and stay
        visible. Nothing is deleted: replaced folders are only no longer read.
        """
        runs = self.included_runs()
        compactions = self.committed_runs().where(F.col("batch_id").startswith("compaction-"))
        n_before = compactions.count()
        merged = self._similar_runs(runs, small_run) if len(runs) > 1 else []
        if not merged:
            return None
        run_id = new_version()
        held = self._committed("deliveries", runs).groupBy(*feedlib.DELIVERY)
        held = held.agg(F.count("*").alias("n_runs"), F.count_if(F.col("run_id").isin(merged)).alias("n_merged"))
        newest = F.max("received_at").over(Window.partitionBy("file_name"))
        held = held.withColumn("whole", (F.col("received_at") == newest) | (F.col("n_runs") > F.col("n_merged"))).where("n_merged > 0")
        held = broadcast_if_small(held.select(*feedlib.DELIVERY, "n_merged", "whole").checkpoint(eager=True))
        lines = self._committed("lines", merged).drop("run_id").join(held, feedlib.DELIVERY).where("whole OR kind = 'rejected'")
        lines = lines.where("n_merged = 1").unionByName(_each_once(lines.where("n_merged > 1")))
        lines.drop("n_merged", "whole").write.mode("errorifexists").parquet(self._path("lines", run_id))
        self._loaded(merged).drop("n_runs").write.mode("errorifexists").parquet(self._path("deliveries", run_id))
        once = self._committed("partials", merged).drop("run_id").join(held.where("whole AND n_merged = 1"), feedlib.DELIVERY, "left_semi")
        written = self.spark.read.parquet(self._path("lines", run_id)).join(held.where("whole AND n_merged > 1"), feedlib.DELIVERY, "left_semi")
        once.unionByName(daily_partials(feedlib.typed_rows(written))).write.mode("errorifexists").parquet(self._path("partials", run_id))
        read = self.committed_runs().where(F.col("run_id").isin(merged))
        read.select("batch_id").distinct().write.mode("errorifexists").parquet(self._path("replaced", run_id))
        if self.committed_runs().where(F.col("batch_id").startswith("compaction-")).count() > n_before:
            return None
        summary = {
            "batch_id": f"compaction-{run_id}",
            "high_water": read.agg(F.max("high_water")).first()[0],
            "n_deliveries": int(self.spark.read.parquet(self._path("deliveries", run_id)).count()),
        }
        self.commit(run_id, summary)
        return run_id

    def _latest_partials(self, runs: list[str]) -> DataFrame:
        """Daily partial sums of the latest deliveries; those that several runs hold are summed anew from their lines."""
        whole = self._latest(runs).where("n_runs = 1")
        partials = self._committed("partials", runs).drop("run_id").join(whole, feedlib.DELIVERY, "left_semi")
        return partials.unionByName(daily_partials(feedlib.typed_rows(self._latest_lines(runs, shared_only=True))))

    def daily_carrier_delay(self) -> DataFrame:
        """Per (flight_date, carrier): rows, late rows and mean arrival delay over
        the latest loaded delivery of every file, from per-delivery partial sums."""
        runs = self.included_runs()
        if not runs:
            return self.spark.createDataFrame([], "flight_date date, carrier string, n_flights bigint, n_late bigint, avg_arr_delay double")
        return self._latest_partials(runs).groupBy("flight_date", "carrier").agg(
            F.sum("n").cast("long").alias("n_flights"),
            F.sum("n_late").cast("long").alias("n_late"),
            F.try_divide(F.sum("sum_arr").cast("double"), F.sum("n_arr").cast("double")).alias("avg_arr_delay"),
        )

    def quarantine(self) -> DataFrame:
        """Rejected lines of committed runs, with the run that first loaded them."""
        lines = self._committed("lines")
        if lines is None:
            return self.spark.createDataFrame([], "file_name string, line_no int, received_at timestamp, line string, reason string, run_id string")
        rejected = lines.where(F.col("kind") == "rejected")
        return rejected.groupBy(*feedlib.REJECT_COLUMNS).agg(F.min("loaded_by").alias("run_id"))


def _each_once(lines: DataFrame) -> DataFrame:
    """Each line once, as the first run that loaded it left it."""
    rest = F.struct(*[c for c in lines.columns if c not in LINE_KEY])
    return lines.groupBy(*LINE_KEY).agg(F.min_by(rest, "loaded_by").alias("line_")).select(*LINE_KEY, "line_.*").select(*lines.columns)


def _typed_schema() -> T.StructType:
    return T.StructType(
        [*FLIGHTS_SCHEMA.fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()), T.StructField("received_at", T.TimestampType())]
    )
