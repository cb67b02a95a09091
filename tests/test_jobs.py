"""The multi-table jobs: counts, reruns and restarts after a stop."""

from skylane.operators import distributions, summaries
from skylane.plans import jobs, preparation
from skylane.sources.readers import read_airports, read_flights
from skylane.sources.store import TableStore


def _counts(df):
    return {r["table_name"]: r["n_rows"] for r in df.collect()}


def test_daily_run_rerun_and_restart_leave_the_same_tables(spark, sf001, scratch_dir):
    flights, airports = read_flights(spark, sf001), read_airports(spark, sf001)
    store = TableStore(spark, f"{scratch_dir}/daily")
    first = _counts(jobs.daily_delay_run(flights, airports, store))
    assert set(first) == set(jobs.DAILY_TABLES) and first["model_metrics"] == 9
    # a run stopped midway: a half-written version of the prepared table, never committed
    store.write_version(flights.limit(3), preparation.PREPARED_TABLE)
    assert store.read(preparation.PREPARED_TABLE).count() == first["prepared_flights"]
    second = _counts(jobs.daily_delay_run(flights, airports, store))
    assert second == first


def test_chart_export_counts(spark, sf001, scratch_dir):
    flights, airports = read_flights(spark, sf001), read_airports(spark, sf001)
    store = TableStore(spark, f"{scratch_dir}/charts")
    got = _counts(jobs.chart_tables_export(flights, airports, store))
    assert set(got) == set(jobs.CHART_TABLES)
    assert got["dep_delay_histogram"] == 20
    assert got["delay_points_by_day"] == distributions.delay_points_by_day(flights).count()
    assert got["delay_by_weekday"] == summaries.delay_by_weekday(flights).count()
    assert got["delay_pair_density"] == distributions.delay_pair_density(flights).count()
    full = summaries.delay_by_carrier(flights).count()
    assert 1 <= got["delay_by_carrier"] <= full
    assert got["carrier_delay_shared_scale"] == got["delay_by_carrier"]
    assert _counts(jobs.chart_tables_export(flights, airports, store)) == got
