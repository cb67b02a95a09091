"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one and projected on random directions; the projections, shifted
and cut into steps, give one bucket key per table. Vectors that meet in a bucket are compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.common import staged
from skylane.llm.components import components

MIN_COSINE = 0.98
# At a cosine of 0.98 (distance 0.2) one projection falls in the same step with chance 0.84, all
# eight of a table with 0.25, and at least one of the 24 tables agrees with chance 0.999.
STEP = 1.0
PROJECTIONS = 8
TABLES = 24
# Vectors compared with each other at once; a larger bucket is cut into blocks that meet pairwise.
BLOCK = 2_000
TASK_ROWS = 20_000


@lru_cache(maxsize=8)
def _projections(dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([10, dims])
    return rng.standard_normal((dims, TABLES * PROJECTIONS)), rng.random(TABLES * PROJECTIONS) * STEP, rng.integers(1, 1 << 62, PROJECTIONS) | 1


def table_keys(vectors: np.ndarray) -> np.ndarray:
    """One bucket key per table for rows of unit vectors."""
    directions, shifts, factors = _projections(vectors.shape[1])
    steps = np.floor((vectors @ directions + shifts) / STEP).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    with np.errstate(over="ignore"):
        keys = (steps * factors).sum(axis=2)
        return keys ^ (keys >> 29)


def unit_rows(vectors: list) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in vectors:
        out = pd.Series([None] * len(batch), dtype=object)
        for _, part in batch.groupby(batch.map(len)):
            found = table_keys(unit_rows(part.tolist()))
            for at, row in zip(part.index, found):
                out.iat[batch.index.get_loc(at)] = row
        yield out


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Per vector the links found first in this bucket's table, and the smallest vector linked to within the bucket's blocks."""
    found = []
    for (table, _, one, other), part in rows.groupby(["table", "bucket", "one", "other"], sort=False):
        if len(part) < 2:
            continue
        ids, copies, block = part["id"].to_numpy(), part["copies"].to_numpy(), part["block"].to_numpy()
        vectors, keys = unit_rows(part["embedding"].tolist()), np.array(part["keys"].tolist())
        left, right = (np.flatnonzero(block == one), np.flatnonzero(block == other))
        linked = vectors[left] @ vectors[right].T >= MIN_COSINE
        if one == other:
            np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        new = linked.copy()
        for earlier in range(table):
            new &= keys[left, earlier][:, None] != keys[right, earlier][None, :]
        links = np.zeros(len(part), np.int64)
        links[left] += new @ copies[right]
        if one != other:
            links[right] += new.T @ copies[left]
        root = np.arange(len(part))[np.argsort(np.argsort(ids))]
        by_rank = np.sort(ids)
        while True:  # the smallest id spreads over the links
            before = root.copy()
            near = np.where(linked, root[right][None, :], len(ids)).min(axis=1)
            root[left] = np.minimum(root[left], near)
            near = np.where(linked, root[left][:, None], len(ids)).min(axis=0)
            root[right] = np.minimum(root[right], near)
            if (root == before).all():
                break
        touched = np.zeros(len(part), bool)
        touched[left], touched[right] = linked.any(axis=1), touched[right] | linked.any(axis=0)
        if one != other:
            touched[left] = linked.any(axis=1)
        found.append(pd.DataFrame({"id": ids[touched], "links": links[touched], "root": by_rank[root[touched]]}))
    return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Links join vectors of one label and dimension with a cosine of 0.98 or more. Null, empty and zero vectors, those with
    null or non-finite components, and rows with a null label link with nothing. Equal vectors of a label are hashed and compared
    once and counted as often as they occur. ``component_id`` is the smallest vec_id reachable over links.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"), F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2"))
    same = ["label", "h1", "h2"]
    firsts = rows.where("embedding IS NOT NULL").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = rows.join(firsts.select(F.col("id").alias("vec_id"), "copies"), "vec_id").where("embedding IS NOT NULL").dropDuplicates(["vec_id"])
    distinct = staged(distinct.select(F.col("vec_id").alias("id"), "label", "copies", "embedding", F.pandas_udf(_keys, "array<long>")("embedding").alias("keys")), "vector-keys")
    places = distinct.select("id", "label", F.size("embedding").alias("dims"), F.posexplode("keys").alias("table", "key"))
    places = staged(places.select("id", "table", F.xxhash64("label", "dims", "table", "key").alias("bucket")), "vector-buckets")
    sizes = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = places.join(sizes, "bucket").withColumn("blocks", F.floor(F.col("size") / BLOCK).cast("int") + 1)
    met = met.withColumn("block", F.pmod(F.xxhash64("id", "table"), F.col("blocks")).cast("int"))
    # Block b meets itself and each other block once.
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("id", "table", "bucket", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    met = staged(met, "vector-meetings")
    tasks = met.count() // TASK_ROWS + 1
    meetings = met.join(distinct.select("id", "copies", "embedding", "keys"), "id").withColumn(
        "task", F.pmod(F.xxhash64("bucket", "one", "other"), F.lit(tasks))
    )
    found = staged(meetings.groupBy("task").applyInPandas(_compare, "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = firsts.join(links, "id", "left").join(groups, "id", "left")
    named = named.select(*same, F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    usable_label = F.when(F.col("embedding").isNotNull(), F.col("label")).alias("label")
    out = rows.select("vec_id", usable_label, "h1", "h2").join(named, same, "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
