"""Delay records before each flight's date, as model inputs free of later knowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import carrier_normal_form, is_late, late_label, ratio
from skylane.operators.joins import broadcast_if_small
from skylane.sources.schemas import FLIGHT_COLUMNS

# Whose record each group of columns holds; ``code`` is the carrier in normal form.
RECORDS = {"carrier": ["code"], "origin": ["origin_airport_id"], "route": ["origin_airport_id", "dest_airport_id"]}


def _records(rows: DataFrame, name: str, keys: list[str], days: int) -> DataFrame:
    """The record of each value of ``keys`` on every date on which it has flights.

    Flights are summed per date first, so a window row stands for a day, however many flights it had.
    """
    per_day = rows.where(F.col("flight_date").isNotNull()).groupBy(*keys, "flight_date")
    per_day = per_day.agg(F.count("arr_delay").alias("n"), F.sum("arr_delay").alias("s"), F.count_if(is_late("arr_delay")).alias("late"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    n = F.sum("n").over(before)
    return per_day.select(
        *keys, "flight_date", n.alias(f"{name}_n"), ratio(F.sum("s").over(before), n).alias(f"{name}_avg_arr_delay"), ratio(F.sum("late").over(before), n).alias(f"{name}_late_rate")
    )


def flight_history_features(flights: DataFrame, days: int = 28) -> DataFrame:
    """Every flight with its late label and the delay records of its carrier, origin airport and route.

    A record covers flights with a known arrival delay from ``days`` days before the flight's date to the day before it:
    their number, mean arrival delay and share of late arrivals. Carriers are matched in normal form. A flight without a date has
    empty records, one without a carrier an empty carrier record; empty ones count 0 and have NULL for mean and share.
    """
    rows = flights.select(*FLIGHT_COLUMNS, late_label("arr_delay").alias("label"), carrier_normal_form("carrier").alias("code"))
    out = rows
    for name, keys in RECORDS.items():
        records = _records(rows, name, keys, days)
        out = out.join(broadcast_if_small(records), [*keys, "flight_date"], "left")
    columns = [[F.coalesce(f"{name}_n", F.lit(0)).cast("long").alias(f"{name}_n"), f"{name}_avg_arr_delay", f"{name}_late_rate"] for name in RECORDS]
    return out.select(*FLIGHT_COLUMNS, "label", *[c for group in columns for c in group])
