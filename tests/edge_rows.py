"""Hand-written flight and airport rows covering the cleaning rules; made up for the tests."""

import datetime as dt

from skylane.sources.schemas import AIRPORTS_SCHEMA, FLIGHTS_SCHEMA

D = dt.date(2026, 1, 4)

EDGE_FLIGHTS = [
    (1, 1, "AA", 1, 2, 10, 15, D),      # exactly 15 is on time
    (1, 1, "AA", 1, 2, 10, 15, D),      # duplicate
    (1, 1, "BB", 2, 1, 20, 16, D),      # just late
    (1, 1, "BB", 2, 1, -5, None, D),    # early departure, missing arrival
    (1, 1, "BB", 2, 1, -5, 0, D),       # equals the row above only after the fill
    (31, 7, "CC", 9, 1, None, 40, D),   # upper bounds, unknown origin, NULL feature
    (0, 2, "AA", 3, 1, 0, -10, D),      # day 0 passes
    (32, 2, "CC", 3, 1, 5, 5, D),       # bad day
    (2, 8, "DD", 3, 1, 5, 5, D),        # bad weekday
    (None, 3, None, 1, 3, 60, 70, D),   # NULL day and carrier
]

EDGE_AIRPORTS = [(1, "Twin", "XA", "Twin North"), (2, "Twin", "XB", "Twin South"), (3, "Solo", "XA", "Solo Field")]


def edge_tables(spark):
    return (
        spark.createDataFrame(EDGE_FLIGHTS, FLIGHTS_SCHEMA),
        spark.createDataFrame(EDGE_AIRPORTS, AIRPORTS_SCHEMA),
    )
