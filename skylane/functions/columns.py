"""Column expressions: labels, calendar fields, names, ratios and keyed hashes.

Everything here is a JVM-side expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_MINUTES = 15

# Weekday names, looked up by value, Sunday first (1 = Sunday ... 7 = Saturday).
FRENCH_WEEKDAYS = ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def late_label_nullable(arr_delay: str | Column = "arr_delay", minutes: int = LATE_MINUTES) -> Column:
    """1 when the arrival delay is above ``minutes``, 0 otherwise, NULL when unknown."""
    return is_late(arr_delay, minutes).cast("int")


def late_label(arr_delay: str | Column = "arr_delay", minutes: int = LATE_MINUTES) -> Column:
    """1 when the arrival delay is above ``minutes``, else 0; unknown counts as on time."""
    return F.when(is_late(arr_delay, minutes), 1).otherwise(0)


def is_late(arr_delay: str | Column = "arr_delay", minutes: int = LATE_MINUTES) -> Column:
    """Whether the delay is above ``minutes``; NULL when unknown, and NaN is unknown."""
    delay = col_(arr_delay)
    return F.when(~F.isnan(delay.cast("double")), delay > F.lit(minutes))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 for none)."""
    return F.count_if(cond).cast("long")


def weekday_name(day_of_week: str | Column = "day_of_week", names: Sequence[str] = FRENCH_WEEKDAYS) -> Column:
    """Name of weekday ``1..len(names)``; NULL for any other value."""
    arr = F.array(*[F.lit(n) for n in names])
    return F.get(arr, col_(day_of_week) - F.lit(1))


def carrier_normal_form(carrier: str | Column = "carrier") -> Column:
    """Carrier with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(col_(carrier), r"^\s+|\s+$", ""))


def null_safe_row_hash(cols: Sequence[str], *extra: Column, seed: int = 42) -> Column:
    """64-bit hash of a whole row in which NULL is distinct from every value.

    A NULL indicator goes next to each value because Spark's hash skips NULLs,
    which would otherwise let (NULL, 5) and (5, NULL) collide.
    """
    parts: list[Column] = []
    for c in cols:
        parts.append(F.col(c))
        parts.append(F.col(c).isNull())
    parts.extend(extra)
    return F.xxhash64(F.lit(seed), *parts)


def unit_draw(h: Column, resolution: int = 1_000_000) -> Column:
    """Map a 64-bit hash to a uniform draw in [0, 1) with the given resolution."""
    return F.pmod(h, F.lit(resolution)).cast("double") / F.lit(float(resolution))
