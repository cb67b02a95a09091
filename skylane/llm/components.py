"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.common import staged


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link vertices to the smallest vertex of a neighbourhood.

    With ``larger_only`` each vertex links its larger neighbours to the smallest vertex around it; else
    its smaller neighbours and itself. The minimum is aggregated first, so a vertex with very many edges is no task of its own.
    """
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex is either a centre or linked to one centre alone."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("outer")), F.struct(F.col("b").alias("id"), F.lit(0).alias("outer")))).alias("end"))
    roles = ends.groupBy("end.id").agg(F.sum("end.outer").alias("links"), F.min("end.outer").alias("least"))
    return roles.where("links > 1 OR (links = 1 AND least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every vertex of the edges ``a, b``; a component is named by its smallest vertex.

    Alternates the two kinds of links until each component is a star around its smallest
    vertex. Loops, repeated edges and nulls are ignored; no edges give an empty table.
    """
    now = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(now):
        now = staged(_to_smallest(_to_smallest(now, True), False), "links")
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
