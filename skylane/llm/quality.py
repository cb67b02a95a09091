"""Quality rules: fixed base limits, then robust multivariate outliers per language and source.

Each document's statistics become a short vector. A minimum-covariance-determinant
estimate per language and source describes its ordinary documents; a document too far from them by
Mahalanobis distance is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.common import broadcast_if_few, staged

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share of a group's documents that the estimate is built on.
CORE = 0.75
# Scale below which differences in a vector's component don't matter; also the side of the cells it is counted in.
TOLERANCE = (0.05, 0.05, 0.35, 0.1)
# Documents that a wider group's estimate counts for beside that of a narrower one.
WIDER = 100
# Chance that an ordinary document lies beyond the distance limit, were vectors normal.
TAIL = 1e-6


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The STATISTICS of a whole text."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that the text has at least twice."""
    n = len(words)
    if n < 4:
        return 0
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    windows = codes[:-2] * len(known) + codes[1:-1]
    if len(known) >= 1 << 21:
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * len(known) + codes[2:]
    _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[at] > 1
    inside = np.zeros(n, bool)
    for k in range(3):
        inside[k : n - 2 + k] |= again
    return int(inside.sum())


def _statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_statistics(t) for t in batch], columns=list(STATISTICS), dtype="int64")


def _chi2_cdf(x: float, even_dims: int) -> float:
    term, total = 1.0, 1.0
    for k in range(1, even_dims // 2):
        term *= x / 2 / k
        total += term
    return 1 - math.exp(-x / 2) * total


def _chi2_limit(share: float, even_dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, even_dims) < share else (low, mid)
    return high


def minimum_covariance(weights: np.ndarray, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the tightest CORE of weighted cells.

    Starts at the medians, then repeats: take the cells nearest to the centre until they
    hold the core, and estimate anew from them. Each step lowers the determinant or ends.
    """
    dims = sums.shape[1]
    means = sums / weights[:, None]
    floor = np.diag(np.square(TOLERANCE))
    core = CORE * weights.sum()

    def median(values: np.ndarray) -> float:
        order = np.argsort(values, kind="stable")
        return values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]

    centre = np.array([median(means[:, k]) for k in range(dims)])
    spread = np.array([1.4826 * median(np.abs(means[:, k] - centre[k])) for k in range(dims)])
    cov, before = np.diag(spread**2) + floor, np.inf
    limit = _chi2_limit(CORE, dims)
    consistency = CORE / _chi2_cdf(limit, dims + 2)
    for _ in range(100):
        gap = means - centre
        order = np.argsort(np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov), gap), kind="stable")
        reached = np.cumsum(weights[order])
        part = np.zeros(len(weights))
        part[order] = np.clip((core - (reached - weights[order])) / weights[order], 0, 1)
        new_centre = part @ sums / core
        new = (np.tensordot(part, products, 1) / core - np.outer(new_centre, new_centre)) * consistency + floor
        det = np.linalg.det(new)
        if det >= before * (1 - 1e-9):
            break
        centre, cov, before = new_centre, new, det
    return centre, cov


def _estimate(cells: pd.DataFrame) -> pd.DataFrame:
    products = np.array(cells["products"].tolist(), float).reshape(len(cells), len(TOLERANCE), -1)
    centre, cov = minimum_covariance(cells["n"].to_numpy(float), np.array(cells["sums"].tolist(), float), products)
    return pd.DataFrame({"group": cells["group"].iloc[:1], "n": [int(cells["n"].sum())], "centre": [centre], "cov": [cov.ravel()]})


def _blended(levels: pd.DataFrame) -> pd.DataFrame:
    """One group's estimate: from all documents to its language to itself, each mixed with the wider one by its own size."""
    rows = [(row.n, np.array(row.centre), np.array(row.cov).reshape(len(TOLERANCE), -1)) for row in levels.sort_values("level", ascending=False).itertuples()]
    _, centre, cov = rows[0]
    for n, own, own_cov in rows[1:]:
        share, gap = n / (n + WIDER), own - centre
        centre = centre + share * gap
        cov = share * own_cov + (1 - share) * cov + share * (1 - share) * np.outer(gap, gap)
    return pd.DataFrame({"own": levels["own"].iloc[:1], "centre": [centre], "inverse": [np.linalg.inv(cov).ravel()]})


def judge(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) of ``docs`` (with ``text``, ``lang``, ``source``) plus the STATISTICS, ``base_failed``, ``distance`` and ``kept``.

    Base limits: at least MIN_WORDS words, and at most MAX_REPEAT_PERCENT percent of them in
    repeated 3-word windows. Null and empty texts have no words and fail. Estimates cover all documents within the
    base limits. That of a language and source is mixed with those of the language and of all documents, which
    weigh less the more documents it has itself. A null language or source is a group like any other. Columns named
    like an added one are replaced. Repeated rows are judged alike.
    """
    added = [*STATISTICS, "base_failed", "distance", "kept"]
    docs = docs.drop(*added)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    statistics = F.pandas_udf(_statistics, ", ".join(f"{name} long" for name in STATISTICS))
    keep = [c for c in keep or docs.columns if c not in added]
    # The caller's columns travel in one struct, so that none clashes with a name used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "lang", "source", statistics("text").alias("statistics"))
    rows = staged(rows.select("row", "lang", "source", "statistics.*").withColumn("base_failed", failed), "quality")
    n = F.greatest(F.col("n_words"), F.lit(1))
    vector = F.array(
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), F.sqrt(F.col("n_symbols") / n), F.log1p(F.col("n_dup_lines")), F.sqrt(F.col("n_repeat_words") / n)
    )
    dims = range(len(TOLERANCE))
    group = F.to_json(F.struct("lang", "source"))
    levels = F.array(group, F.to_json(F.struct("lang")), F.lit("all"))
    cell = F.transform(F.arrays_zip(F.col("v").alias("x"), F.lit(list(TOLERANCE)).alias("side")), lambda z: F.round(z["x"] / z["side"]).cast("int"))
    cells = (
        rows.where("NOT base_failed")
        .select("lang", "source", vector.alias("v"))
        .withColumn("cell", cell)
        .groupBy("lang", "source", "cell")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(F.col("v")[i]) for i in dims]).alias("sums"),
            F.array(*[F.sum(F.col("v")[i] * F.col("v")[j]) for i in dims for j in dims]).alias("products"),
        )
        .select(F.explode(levels).alias("group"), "cell", "n", "sums", "products")
        .groupBy("group", "cell")
        .agg(
            F.sum("n").alias("n"),
            F.array(*[F.sum(F.col("sums")[i]) for i in dims]).alias("sums"),
            F.array(*[F.sum(F.col("products")[i]) for i in range(len(dims) ** 2)]).alias("products"),
        )
    )
    estimates = staged(cells.groupBy("group").applyInPandas(_estimate, "group string, n long, centre array<double>, cov array<double>"), "quality-estimates")
    at = rows.select("lang", "source").distinct().select(group.alias("own"), F.posexplode(levels).alias("level", "group"))
    chosen = at.join(estimates, "group").groupBy("own").applyInPandas(_blended, "own string, centre array<double>, inverse array<double>")
    gap = F.transform(F.arrays_zip(F.col("v").alias("x"), F.col("centre").alias("c")), lambda z: z["x"] - z["c"])
    distance = sum(
        (F.col("gap")[i] * F.col("gap")[j] * F.col("inverse")[i * len(dims) + j] for i in dims for j in dims), F.lit(0.0)
    )
    # One row per language and source; broadcast, a large group needn't meet in one task.
    judged = rows.withColumns({"v": vector, "own": group}).join(broadcast_if_few(staged(chosen, "quality-chosen"), 100_000), "own", "left").withColumn("gap", gap).withColumn("distance", F.sqrt(F.greatest(distance, F.lit(0.0))))
    limit = math.sqrt(_chi2_limit(1 - TAIL, len(dims)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))).select("row.*", *added)
