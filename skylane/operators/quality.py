"""Profiling and data-quality reports over the raw flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import carrier_normal_form, count_where


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeats included."""
    return df.agg(F.count("*").alias("n_rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, table rows and NULL count.

    A single pass computes every count; empty strings and NaN are not NULL.
    """
    cols = df.columns
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *[count_where(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stack = ", ".join(f"{i + 1}, '{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(
        f"stack({len(cols)}, {stack}) AS (position, column_name, n_nulls)", "n_rows"
    ).select(
        F.col("position").cast("int"), "column_name", F.col("n_rows").cast("long"), F.col("n_nulls").cast("long")
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Whole rows occurring more than once, with their number of copies.

    Grouping treats NULL as equal to NULL; copies are counted map-side first.
    """
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies")).where(F.col("n_copies") > 1)


CALENDAR_ISSUES = [
    "day_of_month_null",
    "day_of_month_out_of_range",
    "day_of_week_null",
    "day_of_week_out_of_range",
    "flight_date_null",
    "calendar_mismatch",
]


def calendar_quality(flights: DataFrame) -> DataFrame:
    """Count rows with missing, out-of-range or inconsistent calendar fields.

    All six issues are always reported, with 0 when none occur; one row can
    count under several issues. Weekdays run 1 = Sunday to 7 = Saturday.
    """
    dom, dow, d = F.col("day_of_month"), F.col("day_of_week"), F.col("flight_date")
    in_range = dom.between(1, 31) & dow.between(1, 7)
    conds = [
        dom.isNull(),
        dom.isNotNull() & ~dom.between(1, 31),
        dow.isNull(),
        dow.isNotNull() & ~dow.between(1, 7),
        d.isNull(),
        d.isNotNull() & in_range & ((dom != F.dayofmonth(d)) | (dow != F.dayofweek(d))),
    ]
    counts = flights.agg(*[count_where(c).alias(f"n{i}") for i, c in enumerate(conds)])
    stack = ", ".join(f"'{name}', n{i}" for i, name in enumerate(CALENDAR_ISSUES))
    return counts.selectExpr(f"stack({len(conds)}, {stack}) AS (issue, n)")


def carrier_code_variants(flights: DataFrame) -> DataFrame:
    """Raw carrier values whose normal form (trimmed, upper case) another value shares.

    The raw values are counted first, so the window only sees one row per
    distinct raw value.
    """
    raw = flights.where(F.col("carrier").isNotNull()).groupBy("carrier").agg(F.count("*").alias("n"))
    by_canonical = Window.partitionBy("canonical")
    return (
        raw.withColumn("canonical", carrier_normal_form("carrier"))
        .withColumn("n_variants", F.count("*").over(by_canonical))
        .where(F.col("n_variants") > 1)
        .select("canonical", F.col("carrier").alias("variant"), "n")
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows sorted by every column ascending, NULLs first.

    Strings compare by UTF-8 bytes, which is Unicode code-point order. The sort
    and limit run as a per-task top-n and a merge of ``n`` rows per task.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def valid_airports(airports: DataFrame) -> DataFrame:
    """Airport rows fit to serve as a join dimension, with a validity flag.

    A row is valid when its id is not NULL and no other row has the same id,
    and city, state and name are not NULL and not blank. Rows sharing an id are
    all invalid. Ids are counted with an aggregation and joined back, so even a
    heavily repeated id is counted map-side.
    """
    ids = airports.where(F.col("airport_id").isNotNull()).groupBy("airport_id").agg(F.count("*").alias("_n"))
    text_ok = F.lit(True)
    for c in ("city", "state", "name"):
        text_ok = text_ok & F.col(c).isNotNull() & F.col(c).rlike(r"\S")
    return (
        airports.join(ids, "airport_id", "left")
        .withColumn("valid", F.coalesce((F.col("_n") == 1) & text_ok, F.lit(False)))
        .select("airport_id", "city", "state", "name", "valid")
    )
