"""Scans of the input tables with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane import session
from skylane.sources.schemas import (
    AIRPORTS_SCHEMA,
    CSV_HEADER,
    FEED_SCHEMA,
    FLIGHT_COLUMNS,
    FLIGHTS_SCHEMA,
)


# Spaces around text stay, and a quote inside quoted text is written twice.
TEXT_AS_IS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Parquet scan of ``<tables_dir>/<name>.parquet`` under a declared schema, in tasks of bounded size."""
    session.scan_in_small_tasks(spark)
    session.shuffle_in_small_tasks(spark)
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights", FLIGHTS_SCHEMA)


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports", AIRPORTS_SCHEMA)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_feed", FEED_SCHEMA)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = False) -> DataFrame:
    """Read flights or airports from CSV files with a header line; columns are found by name.

    With a schema the result has its columns and types, whatever the order in the file, and other columns of
    the file are left out; a value that doesn't fit its type is NULL, and a missing column is an error. Without one Spark infers
    types with an extra pass over the files. Names of the delivered header are first renamed to the library's.
    An empty field is NULL, a quoted empty one the empty string, and a text of one NUL character NULL.
    Quoted text may hold line breaks only with ``line_breaks``; each file is then read by one task, else large files are split.
    All files of a folder must have the same header.
    """
    session.scan_in_small_tasks(spark)
    session.shuffle_in_small_tasks(spark)
    reader = spark.read.options(header=True, multiLine=line_breaks, nullValue="\0", inferSchema=schema is None, **TEXT_AS_IS)
    df = reader.csv(path)
    df = df.withColumnsRenamed(dict(zip(CSV_HEADER, FLIGHT_COLUMNS)))
    if schema is None:
        return df
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])


# A file read by one task stays within a task's memory.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV into a new folder (fails if it exists).

    Leading and trailing spaces are kept, so text such as padded carrier codes
    survives a round trip.
    """
    (
        df.write.options(header=True, maxRecordsPerFile=CSV_ROWS_PER_FILE, **TEXT_AS_IS)
        .mode("errorifexists")
        .csv(path)
    )
