"""Session settings and the shared output folder.

Written tables and checkpoints go to the shared folder that the cluster names in
``spark.checkpoint.dir``; the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

# Settings that suit these jobs at scale: adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (the hub airport, the largest
# carrier) and turns small build sides into broadcasts only after measuring them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Flight rows take about five bytes each in Parquet, so Spark's default of 128 MB gives one task some 25 million of them,
# and a count per whole row keeps most of these in that task's memory.
SCAN_SPLIT_BYTES = 16 * 2**20


# Tasks after a shuffle hold their distinct rows too. Some 20 bytes of a flight row reach them compressed, so Spark's default of
# 64 MB gives one task three million rows. Small tables keep the size that their number of tasks gives.
SHUFFLE_TASK_BYTES = 16 * 2**20


def _bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)\s*([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def scan_in_small_tasks(spark: SparkSession) -> None:
    """Lower the session's ``spark.sql.files.maxPartitionBytes`` to ``SCAN_SPLIT_BYTES``; a smaller value stays.

    Spark reads the setting when a query runs and knows none for a single table, so it stays lowered.
    """
    if _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes")) > SCAN_SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_SPLIT_BYTES)


def shuffle_in_small_tasks(spark: SparkSession) -> None:
    """Lower the size up to which adaptive execution joins shuffle partitions to ``SHUFFLE_TASK_BYTES``; a smaller value stays.

    Like the size of scans it holds for the session. Above ``spark.sql.shuffle.partitions`` times this size, tasks grow with the table.
    """
    if _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) > SHUFFLE_TASK_BYTES:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_TASK_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none, because a silent local fallback would
    lose data when an executor or the driver host goes away.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs that write tables"
        )
    return path.rstrip("/")


def store_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's tables over one input folder.

    The input path is folded into the name so that runs over different inputs
    never mix, while reruns over the same input find their earlier tables.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/skylane/{job}/{digest}"
