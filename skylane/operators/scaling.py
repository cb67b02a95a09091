"""Scaling of per-carrier summaries for the radar charts, and their long form.

Scaling needs a maximum or a minimum over all carriers. That is one small
aggregate over the already aggregated table, fetched as a few scalars and
inlined as literals, so no table is funnelled through one task. The table is read
twice, so callers checkpoint a summary before scaling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scale_by_shared_max(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled", names: Sequence[str] | None = None) -> DataFrame:
    """Divide every column in ``cols`` by one maximum taken over all of them.

    The maximum keeps its sign; a scaled value is NULL when its input is NULL or
    the maximum is 0 or NULL.
    """
    m = df.agg(F.greatest(*[F.max(c) for c in cols]).alias("m")).first()["m"]
    out_names = list(names) if names else [f"{c}{suffix}" for c in cols]
    m_lit = F.lit(m).cast("double")
    return df.withColumns({n: F.try_divide(F.col(c).cast("double"), m_lit) for c, n in zip(cols, out_names)})


def scale_min_max(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled", names: Sequence[str] | None = None) -> DataFrame:
    """Rescale each column separately to 0..1: ``(x - min) / (max - min)``.

    NULL when the value is NULL or the column's maximum equals its minimum.
    """
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    out_names = list(names) if names else [f"{c}{suffix}" for c in cols]
    scaled = {}
    for i, (c, n) in enumerate(zip(cols, out_names)):
        lo = F.lit(row[f"lo{i}"]).cast("double")
        hi = F.lit(row[f"hi{i}"]).cast("double")
        scaled[n] = F.try_divide(F.col(c).cast("double") - lo, hi - lo)
    return df.withColumns(scaled)


def long_form(df: DataFrame, key: str, metrics: dict[str, str]) -> DataFrame:
    """One row per key and metric; ``metrics`` maps metric name to source column.

    NULL values keep their rows, so every key has one row per metric.
    """
    renamed = df.select(key, *[F.col(src).cast("double").alias(name) for name, src in metrics.items()])
    return renamed.unpivot(key, list(metrics), "metric", "value")
