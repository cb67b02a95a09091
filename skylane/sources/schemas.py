"""Declared schemas of the inputs; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("origin_airport_id", T.IntegerType()),
        T.StructField("dest_airport_id", T.IntegerType()),
        T.StructField("dep_delay", T.IntegerType()),
        T.StructField("arr_delay", T.IntegerType()),
        T.StructField("flight_date", T.DateType()),
    ]
)
FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields]

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)
AIRPORT_COLUMNS = [f.name for f in AIRPORTS_SCHEMA.fields]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Header of the delivered CSV files, in field order; the fields map one to one
# onto FLIGHT_COLUMNS.
CSV_HEADER = [
    "DayofMonth",
    "DayOfWeek",
    "Carrier",
    "OriginAirportID",
    "DestAirportID",
    "DepDelay",
    "ArrDelay",
    "FlightDate",
]
CSV_HEADER_LINE = ",".join(CSV_HEADER)

# The six model inputs, in the order the feature vector holds them.
FEATURE_INPUTS = [
    "day_of_month",
    "day_of_week",
    "carrier",
    "origin_airport_id",
    "dest_airport_id",
    "dep_delay",
]
FEATURE_COLUMNS = [
    "day_of_month",
    "day_of_week",
    "carrier_index",
    "origin_airport_id",
    "dest_airport_id",
    "dep_delay",
]
