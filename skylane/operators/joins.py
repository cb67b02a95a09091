"""Joins of flights to the airport dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.sources.schemas import AIRPORT_COLUMNS

# Largest dimension, in rows, that is shipped whole to every executor. Above it
# the join falls back to a shuffle join, where adaptive execution splits the
# partitions of hot airports.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``dim`` only after checking that it is small.

    The check is one count of the dimension, limited to ``max_rows + 1`` rows, so
    it stays cheap even when the dimension is large.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def join_airports(flights: DataFrame, airports: DataFrame, role: str = "origin") -> DataFrame:
    """Left outer equi-join of airports on the origin (or destination) id.

    Adds ``airport_id, city, state, name``; flights with no matching airport keep
    NULLs there, and a repeated airport id would multiply rows.
    """
    key = {"origin": "origin_airport_id", "dest": "dest_airport_id"}[role]
    dim = broadcast_if_small(airports.select(*AIRPORT_COLUMNS))
    return flights.join(dim, flights[key] == dim["airport_id"], "left")


def unmatched_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids used by flights but missing from airports, with use counts.

    Ids are counted first (a two-phase aggregate, so the hub collapses map-side)
    and only the distinct ids meet the dimension in an anti join.
    """
    uses = flights.select(
        F.explode(
            F.array(
                F.struct(F.col("origin_airport_id").alias("airport_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("dest_airport_id").alias("airport_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("u")
    ).select("u.*")
    counts = uses.groupBy("airport_id").agg(
        F.sum("o").cast("long").alias("n_as_origin"), F.sum("d").cast("long").alias("n_as_dest")
    )
    dim = broadcast_if_small(airports.select("airport_id"))
    return counts.where(F.col("airport_id").isNotNull()).join(dim, "airport_id", "left_anti")
