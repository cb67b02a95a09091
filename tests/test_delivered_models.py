"""Merged deliveries, comparisons, backtests, forecasts and CSV runs; all flights and lines are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from edge_rows import edge_tables
from skylane.functions.columns import late_label
from skylane.operators import comparisons, features, metrics, models
from skylane.plans import backtest, forecast, jobs, merged_flights, training
from skylane.sources import feed as feedlib
from skylane.sources.readers import csv_scan, read_feed, read_flights
from skylane.sources.schemas import CSV_HEADER_LINE, FEED_SCHEMA, FLIGHTS_SCHEMA
from skylane.sources.store import TableStore

DAY = dt.date(2026, 1, 4)


def flights(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def test_carriers_compared_on_shared_routes(spark):
    rows = [(1, 1, "A", 1, 2, 0, 10, DAY), (1, 1, " a ", 1, 2, 0, 20, DAY), (1, 1, "B", 1, 2, 0, 0, DAY), (1, 1, "C", 2, 1, 0, 9, DAY), (1, 1, None, 2, 1, 0, 9, DAY)]
    got = {r["carrier"]: tuple(r)[1:] for r in comparisons.carrier_delay_like_for_like(flights(spark, rows)).collect()}
    assert got == {"A": (2, 2, 15.0, 0.0, 15.0), "B": (1, 1, 0.0, 15.0, -15.0), "C": (1, 0, None, None, None)}


def test_factor_strength_always_has_six_rows(spark):
    rows = [(1, 1, "A", 1, 2, 0, 10, DAY), (1, 1, "A", 3, 2, 1, 10, DAY), (2, 1, "B", 1, 2, 2, 20, DAY), (2, 1, "B", 3, 2, 3, 20, DAY), (9, 9, "Z", 9, 9, 9, None, DAY)]
    got = {r["factor"]: tuple(r)[1:] for r in comparisons.delay_factor_strength(flights(spark, rows)).collect()}
    assert got["day_of_month"] == (2, 1.0, 1.0) and got["day_of_week"] == (1, 0.0, 0.0)
    assert got["origin_airport_id"] == (2, 0.0, -0.5) and got["dep_delay"] == (4, 1.0, None)
    assert {tuple(r)[1:] for r in comparisons.delay_factor_strength(flights(spark, [])).collect()} == {(0, None, None)}
    same = comparisons.delay_factor_strength(flights(spark, rows[:2])).collect()
    assert len(same) == 6 and all(r["explained"] is None and r["adjusted"] is None for r in same)


def _delivery(name, hour, lines):
    at = dt.datetime(2026, 1, 5, hour)
    return [(name, i + 1, line, at) for i, line in enumerate([CSV_HEADER_LINE, *lines])]


def test_a_redelivery_withdraws_what_it_corrects(spark, scratch_dir):
    base = flights(spark, [(4, 1, "AA", 1, 2, 0, 5, DAY)] * 2)
    line = lambda delay: f"4,1,AA,1,2,0,{delay},2026-01-04"
    first = _delivery("aa_20260104_00000001.csv", 1, [line(5), line(6), line(6), line(7)])
    other = _delivery("aa_20260104_00000002.csv", 2, [line(7), line("")])
    again = _delivery("aa_20260104_00000001.csv", 3, [line(5), line(8)])
    feed = lambda *parts: spark.createDataFrame([r for p in parts for r in p], FEED_SCHEMA)
    delays = lambda df: sorted((r["arr_delay"] for r in df.collect()), key=lambda x: (x is None, x))
    store = TableStore(spark, f"{scratch_dir}/runs")
    run = lambda f: delays(merged_flights.merge_delivered_flights(base, f, store))
    assert run(feed(first)) == [5, 5, 6, 7]
    assert run(feed(other)) == [5, 5, 6, 7, None]
    assert run(feed(first, other, again)) == [5, 5, 7, 8, None]
    assert run(feed(first, other, again)) == [5, 5, 7, 8, None]
    assert run(feed(first)) == [5, 5, 7, 8, None]
    once = merged_flights.merge_delivered_flights(base, feed(first, other, again), TableStore(spark, f"{scratch_dir}/once"))
    assert delays(once) == [5, 5, 7, 8, None]


def test_backtest_months_equal_models_fitted_on_earlier_rows(spark, sf001):
    rows = read_flights(spark, sf001).where("month(flight_date) <= 4 OR flight_date IS NULL")
    got = {r["month"]: r for r in backtest.monthly_model_backtest(rows).collect()}
    assert sorted(got) == [2, 3, 4]
    for month in (2, 4):
        earlier, tested = (rows.where(f"month(flight_date) {sign} {month}") for sign in ("<", "="))
        indexer = features.fit_carrier_indexer(earlier, handle_invalid="keep")
        model = models.linear_fit(features.assemble(earlier, indexer))
        want = metrics.binary_metrics(models.linear_score(model, features.assemble(tested, indexer))).first()
        r = got[month]
        assert (r["n_train"], r["n_test"]) == (features.complete_feature_rows(earlier).count(), sum(want[c] for c in ("tp", "fp", "fn", "tn")))
        assert [r[c] for c in ("accuracy", "precision", "recall")] == pytest.approx([want[c] for c in ("accuracy", "precision", "recall")])
    sooner = {r["month"]: r for r in backtest.monthly_model_backtest(rows.where("month(flight_date) <= 3")).collect()}
    assert sooner == {2: got[2], 3: got[3]}
    assert backtest.monthly_model_backtest(rows.limit(0)).count() == 0


def test_forecasts_beat_the_mean_and_use_only_the_plan(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    past = read_flights(spark, sf001)
    forecast.train_forecast(past, store)
    typed = feedlib.typed_rows(feedlib.decode_lines(feedlib.latest_lines(read_feed(spark, sf001)))).checkpoint()
    got = forecast.forecast_flights(typed, store, ["file_name", "line_no", "dep_delay", "arr_delay"])
    means = past.agg(F.avg("dep_delay"), F.avg("arr_delay"), F.avg(F.when(F.col("arr_delay").isNotNull(), late_label("arr_delay")))).first()
    gap = lambda a, b: F.sqrt(F.avg((a - b) ** 2))
    late, p = F.col("arr_delay") > 15, F.col("late_probability")
    loss = lambda q: -F.avg(F.when(late, F.log(q)).when(~late, F.log(1 - q)))
    r = got.agg(
        gap(F.col("dep_delay"), F.col("dep_delay_forecast")), gap(F.col("dep_delay"), F.lit(means[0])), gap(F.col("arr_delay"), F.col("arr_delay_forecast")), gap(F.col("arr_delay"), F.lit(means[1])),
        loss(p), loss(F.lit(means[2])),
    ).first()
    assert r[0] <= r[1] and r[2] <= r[3] and r[4] <= r[5]
    odd = [(None, None, None, None, None, None, None, None), (77, 9, "never seen", -1, -1, 5, 5, dt.date(1999, 1, 1))]
    out = forecast.forecast_flights(flights(spark, odd), store, []).collect()
    assert len(out) == 2 and all(x is not None and math.isfinite(x) for row in out for x in row)


def test_departure_model_is_no_worse_than_the_mean(spark, sf001):
    got = {(r["split"], r["metric"]): r["value"] for r in training.departure_delay_model(read_flights(spark, sf001)).collect()}
    assert got["test", "rmse"] <= got["test", "baseline_rmse"]


def test_forecast_without_flights(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    forecast.train_forecast(flights(spark, []), store)
    row = forecast.forecast_flights(flights(spark, [(1, 1, "A", 1, 2, 0, 0, DAY)]), store, []).first()
    assert row[:2] == (0.0, 0.0) and 0 <= row[2] <= 1


def test_delivered_rows_are_scored_with_the_stored_carrier_numbers(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    training.save_linear_model(read_flights(spark, sf001), store)
    fitted = training.load_model(store, training.LINEAR_MODEL).stages
    weights, labels = fitted[-1].coefficients.toArray(), fitted[0].labels
    rows = [("f", 1, 3, 2, labels[1], 11000, 12000, 40, None), ("f", 2, 3, 2, "never seen", 11000, 12000, 40, 7), ("f", 3, 3, 2, None, 11000, 12000, 40, 7)]
    typed = spark.createDataFrame(rows, "file_name string, line_no int, day_of_month int, day_of_week int, carrier string, origin_airport_id int, dest_airport_id int, dep_delay int, arr_delay int")
    got = {r["line_no"]: r["score"] for r in training.score_delivered_rows(typed, store).collect()}
    want = {k: fitted[-1].intercept + sum(w * x for w, x in zip(weights, (3, 2, c, 11000, 12000, 40))) for k, c in ((1, 1), (2, len(labels)))}
    assert got == pytest.approx(want)


def test_the_chosen_late_model_is_kept(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    got = training.choose_late_model(read_flights(spark, sf001), store).collect()
    assert [r["candidate"] for r in got] == list(training.CANDIDATES)
    (best,) = (r for r in got if r["chosen"])
    assert best["cv_auc"] == max(r["cv_auc"] for r in got) and best["test_auc"] >= 0.8 and abs(best["test_auc"] - best["cv_auc"]) <= 0.05
    assert all(r["test_auc"] is None for r in got if not r["chosen"])
    assert training.load_model(store, training.CHOSEN_LATE_MODEL).stages


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    seven, _ = edge_tables(spark)
    seven = seven.drop("flight_date")
    texts = [("ArrDelay,Carrier,DayOfWeek,note,DayofMonth,DestAirportID,OriginAirportID,DepDelay",), ('5,"A,\nB",1,x,31,2,1,-3',), ("x,,2,y,1,1,9,",)]
    texts += [(f"{k},BB,3,z,{k % 28 + 1},1,2,{k}",) for k in range(60)]
    spark.createDataFrame(texts, "value string").coalesce(1).write.text(f"{scratch_dir}/flights")
    got = csv_scan(spark, f"{scratch_dir}/flights", seven.schema, line_breaks=True)
    assert sorted(map(tuple, got.where("carrier IS NULL OR carrier != 'BB'").collect()), key=str) == [(1, 2, None, 9, 1, None, None), (31, 1, "A,\nB", 1, 2, -3, 5)]
    spark.createDataFrame([("name,state,airport_id,city",), ("Field,S,1,Twin",)], "value string").coalesce(1).write.text(f"{scratch_dir}/airports")
    out = jobs.flights_csv_run(spark, f"{scratch_dir}/flights", f"{scratch_dir}/airports", TableStore(spark, f"{scratch_dir}/store"))
    assert out.count() == 62
    assert {tuple(r) for r in out.where("carrier IS NULL OR carrier != 'BB'").collect()} == {(31, 1, "A,\nB", 1, 2, -3, 5, 1, "Twin", "S", "Field"), (1, 2, None, 9, 1, None, 0, None, None, None, None)}
    with pytest.raises(ValueError, match="flight_date"):
        csv_scan(spark, f"{scratch_dir}/flights", FLIGHTS_SCHEMA)
