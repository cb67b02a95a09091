"""Seeded sampling and train/test splitting of flight rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.columns import null_safe_row_hash, unit_draw

# Copies of one row are regenerated in chunks of at most this many rows, so a
# row repeated a billion times is spread over many tasks instead of one.
COPY_CHUNK = 100_000


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with ``fraction``.

    Rows are drawn as in ``split_rows``, so the same rows and seed give the same
    sample however the input is partitioned.
    """
    return split_rows(df, fraction, seed, "_sampled").where("_sampled = 'train'").drop("_sampled")


def split_rows(df: DataFrame, train: float = 0.8, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Disjoint split into ``'train'`` and ``'test'``, independent of partitioning.

    Each row goes to train with probability ``train``, independently of every
    other row, copies included. The draw of a row is a hash of its content and
    its copy number, so the multiset of (row, split) depends only on the input
    multiset and the seed, never on row order or partitioning. To number the
    copies without putting a heavily repeated row into one task, identical rows
    are first counted (a map-side combined aggregate). A row with more than
    ``COPY_CHUNK`` copies is cut into chunks that are spread over tasks before
    its copies are regenerated, so only such rows pay a second shuffle.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count("*").alias("_k"))

    def regenerate(rows, first, last):
        return rows.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))

    # Rows with at most one chunk of copies are regenerated where the
    # aggregation left them; only heavier rows are cut into chunks and spread.
    light = regenerate(counted.where(F.col("_k") <= COPY_CHUNK), F.lit(1).cast("long"), F.col("_k"))
    heavy = (
        counted.where(F.col("_k") > COPY_CHUNK)
        .select(*cols, "_k", F.explode(F.sequence(F.lit(0), ((F.col("_k") - 1) / COPY_CHUNK).cast("long"))).alias("_chunk"))
        .repartition(*cols, "_chunk")
    )
    heavy = regenerate(
        heavy, F.col("_chunk") * COPY_CHUNK + 1, F.least(F.col("_k"), (F.col("_chunk") + 1) * COPY_CHUNK)
    )
    copies = light.unionByName(heavy)
    u = unit_draw(null_safe_row_hash(cols, F.col("_copy"), seed=seed))
    return copies.select(*cols, F.when(u < F.lit(train), "train").otherwise("test").alias(split_col))
