"""Row-level cleaning of the flight table: repeats, calendar bounds, fills, casts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.columns import col_


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each whole row; NULL equals NULL.

    Spark plans this as a two-phase aggregate on all columns, so copies collapse
    map-side before the shuffle and a heavily repeated row never reaches one
    task in full.
    """
    return df.dropDuplicates()


def filter_calendar_bounds(df: DataFrame, max_day: int = 31, max_weekday: int = 7) -> DataFrame:
    """Keep ``day_of_month <= 31`` and ``day_of_week <= 7``.

    There is no lower bound, so 0 and negative values pass, while a NULL in
    either field drops the row. The predicate reaches the Parquet scan.
    """
    return df.where((F.col("day_of_month") <= max_day) & (F.col("day_of_week") <= max_weekday))


def filter_nonnegative_delay(df: DataFrame, column: str = "dep_delay") -> DataFrame:
    """Drop flights that left early; NULL delays are dropped too."""
    return df.where(F.col(column) >= 0)


def fill_missing_delay(df: DataFrame, cols: Sequence[str] = ("arr_delay",), value: int = 0) -> DataFrame:
    """Set NULL (or NaN) values of ``cols`` to ``value``; other columns stay as given."""
    filled = {}
    for c in cols:
        x = F.col(c)
        dtype = dict(df.dtypes)[c]
        missing = x.isNull() | F.isnan(x) if dtype in ("double", "float") else x.isNull()
        filled[c] = F.when(missing, F.lit(value).cast(dtype)).otherwise(x)
    return df.withColumns(filled)


def to_int_truncating(c: str | Column) -> Column:
    """Convert a number or numeric text to int, truncating toward zero.

    Unparseable text, NaN and out-of-range values become NULL instead of failing
    the job.
    """
    as_double = col_(c).try_cast("double")
    return F.when(~F.isnan(as_double), as_double.try_cast("int"))


def cast_delays(df: DataFrame, cols: Sequence[str] = ("dep_delay", "arr_delay")) -> DataFrame:
    """Convert the delay columns to int, truncating toward zero; bad values become NULL."""
    return df.withColumns({c: to_int_truncating(c) for c in cols})


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select ``cols`` in the given order."""
    return df.select(*cols)


def total_delay(df: DataFrame) -> DataFrame:
    """Add ``total_delay = arr_delay + dep_delay``; NULL when either is NULL."""
    return df.withColumn("total_delay", F.try_add(F.col("arr_delay"), F.col("dep_delay")))


def calendar_parts(df: DataFrame, date_col: str = "flight_date", prefix: str = "date_") -> DataFrame:
    """Add month, day of month and weekday (1 = Sunday) derived from a date column."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "month": F.month(d),
            f"{prefix}day_of_month": F.dayofmonth(d),
            f"{prefix}day_of_week": F.dayofweek(d),
        }
    )
