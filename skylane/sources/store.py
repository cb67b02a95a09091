"""A folder of replaceable Parquet tables with an append-only commit log.

Each write of a table goes to a fresh version folder, and only after the data is
fully written is one row appended to the ``_commits`` log. Readers take the
latest committed version, so a job stopped midway leaves the previous table
visible, and a rerun replaces it without ever deleting or overwriting files.
Old versions stay in place until an operator outside this library retires them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.session import shared_dir

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("committed_ns", T.LongType(), False),
    ]
)


def new_version() -> str:
    """Sortable, unique version id: UTC time and a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Like a checkpoint it cuts the lineage, but later passes read only the columns they need, in a compact form.
    """
    path = f"{shared_dir(df.sparkSession)}/skylane/staged/{name}-{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Replaceable tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new, not yet visible version folder; return its id."""
        version = new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        return version

    def commit(self, name: str, version: str, n_rows: int | None = None) -> int:
        """Make ``version`` the current table ``name``; return its row count.

        The count is read from the written files unless given (for stored
        models, which are not tables).
        """
        if n_rows is None:
            n_rows = self.spark.read.parquet(self.version_path(name, version)).count()
        row = [(name, version, int(n_rows), time.time_ns())]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )
        return int(n_rows)

    def commit_all(self, versions: dict[str, str]) -> dict[str, int]:
        """Make several written versions current at once, with one log append.

        The append is a single file, so readers see either all of the new
        tables or none of them; returns each table's row count.
        """
        counts = {name: int(self.read_version(name, v).count()) for name, v in versions.items()}
        now = time.time_ns()
        rows = [(name, v, counts[name], now) for name, v in versions.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)
        return counts

    def read_version(self, name: str, version: str) -> DataFrame:
        """A written version, committed or not (for the job that wrote it)."""
        return self.spark.read.parquet(self.version_path(name, version))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the new content of table ``name``; return its row count."""
        return self.commit(name, self.write_version(df, name, partition_by))

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except Exception as exc:  # no commit written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current_version(self, name: str) -> str | None:
        commits = self._commits()
        if commits is None:
            return None
        row = (
            commits.filter(F.col("table_name") == name)
            .orderBy(F.col("committed_ns").desc(), F.col("version").desc())
            .select("version")
            .first()
        )
        return None if row is None else row["version"]

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(name, version))

    def read_all(self, name: str) -> DataFrame:
        """All committed versions of ``name`` together, for tables that each run adds to."""
        commits = self._commits()
        versions = [] if commits is None else [r["version"] for r in commits.filter(F.col("table_name") == name).select("version").distinct().collect()]
        if not versions:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*[self.version_path(name, v) for v in sorted(versions)])

    def table_counts(self, names: list[str]) -> DataFrame:
        """``table_name, n_rows`` of the current version of each named table."""
        commits = self._commits()
        schema = "table_name string, n_rows bigint"
        if commits is None:
            return self.spark.createDataFrame([], schema)
        latest = (
            commits.filter(F.col("table_name").isin(names))
            .groupBy("table_name")
            .agg(F.max_by(F.struct("committed_ns", "version", "n_rows"), F.struct("committed_ns", "version")).alias("c"))
        )
        return latest.select("table_name", F.col("c.n_rows").alias("n_rows"))
