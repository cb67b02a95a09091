"""Delay records, figure versions, drift and hotspots; all flights and lines are made up for the tests."""

import datetime as dt

from skylane.operators import drift, history, hotspots
from skylane.plans import figure_history
from skylane.sources.schemas import CSV_HEADER_LINE, FEED_SCHEMA, FLIGHTS_SCHEMA
from skylane.sources.store import TableStore


def day(n):
    return dt.date(2026, 3, 1) + dt.timedelta(days=n)


def flights(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def test_records_hold_only_earlier_days(spark):
    rows = [
        (1, 1, "A", 1, 2, 0, 10, day(0)),
        (1, 1, " a", 1, 3, 0, 30, day(28)),
        (1, 1, "A", 1, 3, 0, 30, day(28)),
        (1, 1, "A", 1, 2, 0, None, day(29)),
        (1, 1, None, 1, 3, 0, 99, day(30)),
        (1, 1, "A", 1, 3, 0, 5, None),
    ]
    got = {(r["flight_date"], r["carrier"]): tuple(r)[8:] for r in history.flight_history_features(flights(spark, rows)).collect()}
    none = (0, None, None)
    assert got[(day(0), "A")] == (0, *none, *none, *none)
    assert got[(day(28), "A")] == got[(day(28), " a")] == (1, 1, 10.0, 0.0, 1, 10.0, 0.0, *none)
    assert got[(day(29), "A")] == (0, 2, 30.0, 1.0, 2, 30.0, 1.0, *none)
    assert got[(day(30), None)] == (1, *none, 2, 30.0, 1.0, 2, 30.0, 1.0)
    assert got[(None, "A")] == (0, *none, *none, *none)
    assert history.flight_history_features(flights(spark, [])).count() == 0


def test_a_hotspot_beats_every_wider_group(spark):
    flown = [("A", 1, 20)] * 6 + [("A", 2, 0)] * 4 + [("B", 1, 20)] * 1 + [("B", 2, 0)] * 9
    rows = [(1, 1, c, o, 9, 0, delay, day(0)) for c, o, delay in flown]
    got = {tuple(r)[:4]: tuple(r)[4:8] for r in hotspots.late_arrival_hotspots(flights(spark, rows), min_flights=5).collect()}
    # All flights: 7 of 20 late. Everyone late from origin 1, so carrier A there is no hotspot of its own.
    assert got == {("A", None, None, None): (10, 6, 0.6, 0.35), (None, 1, None, None): (7, 7, 1.0, 0.35)}
    assert hotspots.late_arrival_hotspots(flights(spark, [])).count() == 0


def test_drift_of_each_column(spark):
    old = flights(spark, [(1, 1, "A", 1, 2, 0, 0, None), (1, 1, "A", 1, 2, 10, 10, None), (1, 1, None, 1, 2, 20, None, None)])
    new = flights(spark, [(1, 2, "A", 1, 2, 10, 10, None), (1, 1, "a", 1, 2, 10, 10, None)])
    got = {r["feature"]: tuple(r)[1:] for r in drift.delivered_flight_drift(old, new).collect()}
    assert got["day_of_month"] == (0.0, 0.0, 0.0, 0.0) and got["day_of_week"] == (0.0, 0.0, 0.5, 0.5)
    assert got["carrier"][1:] == (0.0, 0.5, 0.5) and round(got["carrier"][0], 9) == round(1 / 3, 9)
    assert [round(got[c][3], 9) for c in ("dep_delay", "arr_delay")] == [round(1 / 3, 9), 0.5]
    empty = drift.delivered_flight_drift(old, flights(spark, [])).collect()
    assert len(empty) == 7 and all(tuple(r)[2:] == (None, None, None) for r in empty)


def _delivery(name, at, delays):
    lines = [CSV_HEADER_LINE, *[f"1,1,AA,1,2,0,{d},2026-03-01" for d in delays]]
    return [(name, i + 1, line, at) for i, line in enumerate(lines)]


def test_figures_keep_every_version(spark, scratch_dir):
    at = lambda d, h: dt.datetime(2026, 3, d, h)
    parts = [
        _delivery("aa_20260301_00000001.csv", at(2, 1), [99]),          # replaced before any run sees it
        _delivery("aa_20260301_00000001.csv", at(2, 5), [10, 20]),
        _delivery("aa_20260301_00000002.csv", at(4, 0), ["NA"]),        # at midnight: known to the next run
        _delivery("aa_20260301_00000001.csv", at(6, 3), [20, 10]),      # same figures
        _delivery("aa_20260301_00000001.csv", at(8, 3), []),
        _delivery("aa_20260301_00000002.csv", at(8, 4), []),
    ]
    expected = [(day(0), day(2), 2, 1, 15.0), (day(0), day(4), 3, 1, 15.0), (day(0), day(8), 0, 0, None)]
    feed = lambda n: spark.createDataFrame([r for p in parts[:n] for r in p], FEED_SCHEMA)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(figure_history.record_delay_figures(feed(6), TableStore(spark, f"{scratch_dir}/once"))) == expected
    store = TableStore(spark, f"{scratch_dir}/daily")
    assert rows(figure_history.record_delay_figures(feed(2), store, until=day(2))) == expected[:1]
    assert rows(figure_history.record_delay_figures(feed(6), store, until=day(6))) == expected[:2]
    assert rows(figure_history.record_delay_figures(feed(6), store)) == expected
    assert rows(figure_history.record_delay_figures(feed(6), store)) == expected
