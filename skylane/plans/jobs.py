"""Multi-table jobs: the scheduled daily run and the chart export.

Each writes its tables through a ``TableStore``: every table is written to a
new version and the job commits all of them in one step at the end, so a
rerun, or a restart after a stop midway, leaves the same current tables and
returns the same counts. Steps that feed later steps read back the written
version instead of recomputing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skylane.operators import distributions, joins, quality, sampling, scaling, summaries
from skylane.plans import preparation, training
from skylane.sources.readers import csv_scan
from skylane.sources.schemas import AIRPORTS_SCHEMA, FLIGHTS_SCHEMA
from skylane.sources.store import TableStore

DAILY_TABLES = [
    "prepared_flights",
    "delay_by_calendar",
    "delay_by_weekday",
    "delay_by_city",
    "delay_by_carrier",
    "delay_by_weekday_carrier",
    "model_metrics",
]


def daily_delay_run(flights: DataFrame, airports: DataFrame, store: TableStore) -> DataFrame:
    """Prepare flights, write the five summaries of the prepared rows, train and
    evaluate both models on the prepared rows and write their metrics.

    Every table is written to a new version first and all are committed together
    at the end, so readers never see new summaries next to an old prepared
    table, and a run stopped midway leaves the previous set in place. Returns
    ``table_name, n_rows`` for the seven tables.
    """
    versions = {
        preparation.NULL_PROFILE_TABLE: store.write_version(quality.column_profile(flights), preparation.NULL_PROFILE_TABLE)
    }
    versions["prepared_flights"] = store.write_version(preparation.prepare_flights(flights, airports), "prepared_flights")
    prepared = store.read_version("prepared_flights", versions["prepared_flights"])
    summaries_of = {
        "delay_by_calendar": summaries.delay_by_calendar,
        "delay_by_weekday": summaries.delay_by_weekday,
        "delay_by_city": summaries.delay_by_city,
        "delay_by_carrier": summaries.delay_by_carrier,
        "delay_by_weekday_carrier": summaries.delay_by_weekday_carrier,
    }
    for name, summary in summaries_of.items():
        versions[name] = store.write_version(summary(prepared), name)
    versions["model_metrics"] = store.write_version(training.train_and_evaluate(prepared, store=store), "model_metrics")
    store.commit_all(versions)
    return store.table_counts(DAILY_TABLES)


CHART_TABLES = [
    "delay_points_by_day",
    "dep_delay_histogram",
    "delay_by_weekday",
    "delay_pair_density",
    "delay_by_city",
    "delay_by_carrier",
    "carrier_delay_shared_scale",
    "delay_by_weekday_carrier",
]


def chart_tables_export(flights: DataFrame, airports: DataFrame, store: TableStore, seed: int = 42) -> DataFrame:
    """Write every table behind the delay charts, committing them together.

    Four tables use all raw flights. The 10% sample is drawn once, written, and
    read back for the four sampled tables, so they all see the same rows.
    """
    versions = {
        "delay_points_by_day": store.write_version(distributions.delay_points_by_day(flights), "delay_points_by_day"),
        "dep_delay_histogram": store.write_version(distributions.delay_histogram(flights, "dep_delay", 20), "dep_delay_histogram"),
        "delay_by_weekday": store.write_version(summaries.delay_by_weekday(flights), "delay_by_weekday"),
        "delay_pair_density": store.write_version(distributions.delay_pair_density(flights, 1), "delay_pair_density"),
        "flight_sample": store.write_version(sampling.sample_rows(flights, 0.1, seed), "flight_sample"),
    }
    sample = joins.join_airports(store.read_version("flight_sample", versions["flight_sample"]), airports, "origin")
    versions["delay_by_city"] = store.write_version(summaries.delay_by_city(sample), "delay_by_city")
    versions["delay_by_carrier"] = store.write_version(summaries.delay_by_carrier(sample), "delay_by_carrier")
    by_carrier = store.read_version("delay_by_carrier", versions["delay_by_carrier"])
    shared = scaling.scale_by_shared_max(
        by_carrier, ["avg_dep_delay", "avg_arr_delay"], names=["dep_scaled", "arr_scaled"]
    )
    versions["carrier_delay_shared_scale"] = store.write_version(shared, "carrier_delay_shared_scale")
    versions["delay_by_weekday_carrier"] = store.write_version(summaries.delay_by_weekday_carrier(sample), "delay_by_weekday_carrier")
    store.commit_all(versions)
    return store.table_counts(CHART_TABLES)


def flights_csv_run(spark: SparkSession, flights_csv: str, airports_csv: str, store: TableStore) -> DataFrame:
    """From headed CSV files of flights (seven columns, no date) and airports to the stored cleaned table and trained models.

    Columns are found by name, so their order doesn't matter; text may hold line breaks. The
    late-arrival models are trained on the cleaned rows and kept in ``store``. Returns the cleaned table.
    """
    seven = StructType([f for f in FLIGHTS_SCHEMA if f.name != "flight_date"])
    flights = csv_scan(spark, flights_csv, seven, line_breaks=True)
    airports = csv_scan(spark, airports_csv, AIRPORTS_SCHEMA, line_breaks=True)
    prepared = preparation.run_preparation(flights, airports, store)
    store.replace(training.train_and_evaluate(prepared, store=store), "model_metrics")
    return prepared
