"""Continuous ingest of delivered flight files with Structured Streaming.

Lines arrive as Parquet files in a landing folder. Each micro-batch is decoded
with the batch rules and written through the same append-and-commit log as the
run-by-run load: the batch's rows, rejected lines, deliveries and per-delivery
daily carrier sums go to folders of a fresh attempt id, then one row in the run
log commits the attempt under its batch id. The stream's checkpoint records
which files were consumed, so a restart resumes where it stopped; a batch that
Spark replays after a failure is committed again under the same batch id, and
readers count each batch id once. Late lines and late or repeated deliveries
need no watermark: the current view always takes the latest delivery of every
file, so nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skylane.plans.feed_load import IncrementalFeedLoad
from skylane.sources.schemas import FEED_SCHEMA
from skylane.sources.store import TableStore, new_version


def feed_lines_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming read of feed lines from Parquet files under ``landing``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


class FeedStream:
    """The stream's sink: a ``foreachBatch`` writer into an append-and-commit log.

    After a batch commits, runs of similar size are merged once the views would read more
    than ``max_runs`` runs, so reads stay proportional to the current deliveries
    however long the stream runs (``None`` leaves compaction to the caller). Merging changes no result.
    """

    def __init__(self, store: TableStore, max_runs: int | None = 64):
        self.load = IncrementalFeedLoad(store)
        self.max_runs = max_runs

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        attempt = new_version()
        summary = self.load.write_run(batch, attempt, batch_id=f"stream-{batch_id:012d}")
        self.load.commit(attempt, summary)
        if self.max_runs is not None and len(self.load.included_runs()) > self.max_runs:
            self.load.compact()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops once all files present are consumed."""
        writer = lines.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def rows(self) -> DataFrame:
        """Current typed rows: the latest delivery of every file."""
        return self.load.current()

    def quarantine(self) -> DataFrame:
        return self.load.quarantine()

    def daily_carrier_delay(self) -> DataFrame:
        return self.load.daily_carrier_delay()

    def compact(self) -> str | None:
        """Merge runs of similar size (see ``IncrementalFeedLoad.compact``);
        safe while the stream runs."""
        return self.load.compact()


def run_until_caught_up(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, files_per_batch: int = 1) -> FeedStream:
    """Consume every file now in ``landing`` (resuming from ``checkpoint``) and stop."""
    stream = FeedStream(store)
    query = stream.start(feed_lines_stream(spark, landing, files_per_batch), checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream
