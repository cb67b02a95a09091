"""Delay summaries by calendar, weekday, carrier, city, airport, route and date.

All are single aggregations with partial (map-side) aggregation, so a hot key
such as the hub airport or the largest carrier is pre-aggregated per task before
anything is shuffled. Means skip NULL values. Summaries over raw rows drop NULL
group keys; summaries over prepared rows note where they keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.columns import carrier_normal_form, count_where, is_late, ratio, weekday_name


def delay_by_calendar(prepared: DataFrame) -> DataFrame:
    """Mean arrival delay per observed (day_of_month, day_of_week) pair."""
    return prepared.groupBy("day_of_month", "day_of_week").agg(F.avg("arr_delay").alias("avg_arr_delay"))


def delay_by_weekday(flights: DataFrame) -> DataFrame:
    """Mean departure delay per non-NULL weekday value, with the weekday's name."""
    return (
        flights.where(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week")
        .agg(F.avg("dep_delay").alias("avg_dep_delay"))
        .select("day_of_week", weekday_name("day_of_week").alias("day_name"), "avg_dep_delay")
    )


def delay_by_city(joined: DataFrame, by_state: bool = False) -> DataFrame:
    """Mean arrival delay per city name of flights already joined to airports.

    Same-named cities in different states form one row unless ``by_state``.
    """
    keys = ["city", "state"] if by_state else ["city"]
    out = joined.where(F.col("city").isNotNull())
    if by_state:
        out = out.where(F.col("state").isNotNull())
    return out.groupBy(*keys).agg(F.avg("arr_delay").alias("avg_arr_delay"))


def delay_by_dest_city_state(joined_dest: DataFrame) -> DataFrame:
    """Flight count and mean arrival delay per destination (city, state)."""
    return (
        joined_dest.where(F.col("airport_id").isNotNull())
        .groupBy("city", "state")
        .agg(F.count("*").alias("n_flights"), F.avg("arr_delay").alias("avg_arr_delay"))
    )


def delay_by_carrier(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per non-NULL carrier value, compared exactly."""
    return (
        flights.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(F.avg("dep_delay").alias("avg_dep_delay"), F.avg("arr_delay").alias("avg_arr_delay"))
    )


def delay_by_weekday_carrier(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per observed (day_of_week, carrier) pair, no subtotals."""
    return (
        flights.where(F.col("day_of_week").isNotNull() & F.col("carrier").isNotNull())
        .groupBy("day_of_week", "carrier")
        .agg(F.avg("arr_delay").alias("avg_arr_delay"))
    )


def carrier_weekday_matrix(flights: DataFrame) -> DataFrame:
    """One row per carrier with its mean arrival delay for weekdays 1..7 side by side.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    days = list(range(1, 8))
    wide = (
        flights.where(F.col("carrier").isNotNull() & F.col("day_of_week").between(1, 7))
        .groupBy("carrier")
        .pivot("day_of_week", days)
        .agg(F.avg("arr_delay"))
    )
    return wide.select("carrier", *[F.col(str(d)).alias(f"d{d}") for d in days])


def carrier_profile(joined: DataFrame) -> DataFrame:
    """Per carrier: mean departure delay, arrival delay and joined origin airport id."""
    return (
        joined.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(
            F.avg("dep_delay").alias("avg_dep_delay"),
            F.avg("arr_delay").alias("avg_arr_delay"),
            F.avg("airport_id").alias("avg_airport_id"),
        )
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included; no order is promised."""
    return df.select(column).distinct()


def late_rate_by_carrier(prepared: DataFrame) -> DataFrame:
    """Share of flights arriving more than 15 minutes late, per non-NULL carrier."""
    return (
        prepared.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(F.count("*").alias("n_flights"), count_where(is_late()).alias("n_late"))
        .withColumn("late_rate", ratio(F.col("n_late"), F.col("n_flights")))
    )


def delay_by_origin_airport(prepared: DataFrame) -> DataFrame:
    """Per origin airport id (unmatched included): count, mean delays, late share.

    name, city and state depend on the id alone (the dimension key is unique), so
    they are grouping keys: text in an aggregate function would need a full sort.
    """
    return prepared.groupBy("origin_airport_id", "name", "city", "state").agg(
        F.count("*").alias("n_flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        ratio(count_where(is_late()), F.count("*")).alias("late_rate"),
    )


def top_origin_airports(by_origin: DataFrame, k: int = 10, min_flights: int = 100) -> DataFrame:
    """The ``k`` known origin airports with the highest mean arrival delay.

    Only airports with a name and at least ``min_flights`` flights qualify. The
    sort-and-limit runs as a per-task top-k followed by a merge of ``k`` rows each.
    """
    order = [F.col("avg_arr_delay").desc_nulls_last(), F.col("origin_airport_id").asc()]
    top = (
        by_origin.where(F.col("name").isNotNull() & (F.col("n_flights") >= min_flights))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "origin_airport_id",
        "name",
        "city",
        "state",
        "n_flights",
        "avg_arr_delay",
        "late_rate",
    )


def route_delay(prepared: DataFrame) -> DataFrame:
    """Per observed (origin, destination) pair: flights, late flights, mean arrival delay."""
    return prepared.groupBy("origin_airport_id", "dest_airport_id").agg(
        F.count("*").alias("n_flights"),
        count_where(is_late()).alias("n_late"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def delay_by_state(prepared: DataFrame) -> DataFrame:
    """Per origin state: flights, distinct origin airports, mean arrival delay."""
    return (
        prepared.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count("*").alias("n_flights"),
            F.countDistinct("origin_airport_id").alias("n_airports"),
            F.avg("arr_delay").alias("avg_arr_delay"),
        )
    )


def daily_flight_volume(prepared: DataFrame) -> DataFrame:
    """Per (flight_date, carrier): flights, late flights and mean delays."""
    return (
        prepared.where(F.col("flight_date").isNotNull() & F.col("carrier").isNotNull())
        .groupBy("flight_date", "carrier")
        .agg(
            F.count("*").alias("n_flights"),
            count_where(is_late()).alias("n_late"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            F.avg("arr_delay").alias("avg_arr_delay"),
        )
    )


def delay_by_flight_date(prepared: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Per flight date: count, mean arrival delay, late share and a trailing mean.

    The trailing mean covers the date and the ``trailing_days - 1`` days before
    it, weighted by rows. Instead of a window over all dates (which would put
    every date into one task), each date's sums are copied forward to the dates
    they cover and summed by target date, which stays a distributed aggregation.
    """
    daily = (
        prepared.where(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(
            F.count("*").alias("n_flights"),
            F.sum("arr_delay").alias("sum_arr"),
            F.count("arr_delay").alias("n_arr"),
            count_where(is_late()).alias("n_late"),
        )
    )
    spread = (
        daily.select(
            F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1))).alias("k"), "flight_date", "sum_arr", "n_arr"
        )
        .select(F.date_add("flight_date", F.col("k")).alias("flight_date"), "sum_arr", "n_arr")
        .groupBy("flight_date")
        .agg(F.sum("sum_arr").alias("sum_7d"), F.sum("n_arr").alias("n_7d"))
    )
    return daily.join(spread, "flight_date", "left").select(
        "flight_date",
        "n_flights",
        ratio(F.col("sum_arr"), F.col("n_arr")).alias("avg_arr_delay"),
        ratio(F.col("n_late"), F.col("n_flights")).alias("late_rate"),
        ratio(F.col("sum_7d"), F.col("n_7d")).alias("avg_arr_delay_7d"),
    )


def monthly_delay_trend(prepared: DataFrame) -> DataFrame:
    """Per (year, month) of flight_date: flights, mean arrival delay, late share, carriers."""
    return (
        prepared.where(F.col("flight_date").isNotNull())
        .groupBy(F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(
            F.count("*").alias("n_flights"),
            F.avg("arr_delay").alias("avg_arr_delay"),
            ratio(count_where(is_late()), F.count("*")).alias("late_rate"),
            F.countDistinct("carrier").alias("n_carriers"),
        )
    )


def delay_by_normalized_carrier(prepared: DataFrame) -> DataFrame:
    """Carrier summary with case and white-space variants of a code merged.

    Raw codes such as ``'AB'``, ``'ab'`` and ``' AB '`` are one airline; grouping
    by the normal form (trimmed, upper case) gives one row per airline, with the
    number of raw variants merged into it.
    """
    return (
        prepared.where(F.col("carrier").isNotNull())
        .withColumn("carrier_code", carrier_normal_form("carrier"))
        .groupBy("carrier_code")
        .agg(
            F.countDistinct("carrier").alias("n_variants"),
            F.count("*").alias("n_flights"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            F.avg("arr_delay").alias("avg_arr_delay"),
            ratio(count_where(is_late()), F.count("*")).alias("late_rate"),
        )
    )


def late_share_by_origin(prepared: DataFrame) -> DataFrame:
    """Each origin airport's share of all late arrivals, and its own late rate.

    The per-airport counts are checkpointed, so the flights are read once; the
    network total is summed from them and fetched as one scalar.
    """
    per_origin = (
        prepared.groupBy("origin_airport_id", "name")
        .agg(F.count("*").alias("n_flights"), count_where(is_late()).alias("n_late"))
        .checkpoint(eager=True)
    )
    total_late = per_origin.agg(F.sum("n_late").alias("n")).first()["n"]
    return per_origin.select(
        "origin_airport_id",
        "name",
        "n_flights",
        "n_late",
        ratio(F.col("n_late"), F.lit(total_late)).alias("share_of_late"),
        ratio(F.col("n_late"), F.col("n_flights")).alias("late_rate"),
    )
