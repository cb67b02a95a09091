"""Edge cases on hand-written rows: one per cleaning and metric rule."""

import pytest
from pyspark.sql import functions as F

from edge_rows import edge_tables
from skylane.functions.columns import late_label, late_label_nullable
from skylane.operators import cleaning, distributions, features, joins, metrics, quality, summaries
from skylane.plans import preparation


def test_counts_through_preparation(spark):
    flights, airports = edge_tables(spark)
    assert quality.row_count(flights).first()["n_rows"] == 10
    assert cleaning.drop_duplicates(flights).count() == 9
    assert preparation.prepare_flights(flights, airports).count() == 6


def test_null_profile(spark):
    flights, _ = edge_tables(spark)
    prof = {r["column_name"]: (r["position"], r["n_rows"], r["n_nulls"]) for r in quality.column_profile(flights).collect()}
    assert [prof[c][0] for c in flights.columns] == list(range(1, 9))
    assert {c for c, v in prof.items() if v[2] == 1} == {"day_of_month", "carrier", "dep_delay", "arr_delay"}
    assert all(v[1] == 10 for v in prof.values())


def test_flagship_on_prepared_rows(spark):
    flights, airports = edge_tables(spark)
    got = {(r[0], r[1]): r[2] for r in summaries.delay_by_calendar(preparation.prepare_flights(flights, airports)).collect()}
    assert got == {(0, 2): -10.0, (1, 1): 7.75, (31, 7): 40.0}


def test_fill_keeps_rows_that_differ_only_by_null_and_zero(spark):
    flights, airports = edge_tables(spark)
    prepared = preparation.prepare_flights(flights, airports)
    bb = prepared.where((F.col("carrier") == "BB") & (F.col("arr_delay") == 0)).count()
    assert bb == 2


def test_unmatched_origin_keeps_row_with_null_airport(spark):
    flights, airports = edge_tables(spark)
    row = preparation.prepare_flights(flights, airports).where(F.col("origin_airport_id") == 9).first()
    assert row["airport_id"] is None and row["city"] is None


def test_both_labels(spark):
    flights, _ = edge_tables(spark)
    nullable = [r[0] for r in flights.select(late_label_nullable()).collect()]
    filled = [r[0] for r in flights.select(late_label()).collect()]
    assert sorted(nullable, key=lambda x: (x is None, x)) == [0] * 6 + [1] * 3 + [None]
    assert sorted(filled) == [0] * 7 + [1] * 3


def test_city_means_on_raw_joined_rows(spark):
    flights, airports = edge_tables(spark)
    got = {r["city"]: r["avg_arr_delay"] for r in summaries.delay_by_city(joins.join_airports(flights, airports)).collect()}
    assert got == {"Solo": 0.0, "Twin": pytest.approx(23.2)}


def test_carrier_index_ties_alphabetical(spark):
    flights, _ = edge_tables(spark)
    got = {r["carrier"]: r["carrier_index"] for r in features.carrier_index_table(flights).collect()}
    assert got == {"AA": 0.0, "BB": 1.0, "CC": 2.0, "DD": 3.0}


def test_cast_truncates_and_nulls_bad_text(spark):
    df = spark.createDataFrame([("1.9",), ("-1.9",), ("NA",), ("NaN",)], "d string")
    got = [r[0] for r in df.select(cleaning.to_int_truncating("d")).collect()]
    assert got == [1, -1, None, None]


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(5,), (5,)], "dep_delay int")
    rows = distributions.delay_histogram(df).collect()
    assert len(rows) == 20
    assert rows[0]["lo"] == 4.5 and rows[-1]["hi"] == 5.5
    assert [r["bin"] for r in rows if r["n"]] == [10] and sum(r["n"] for r in rows) == 2


def test_histogram_of_empty_column(spark):
    df = spark.createDataFrame([(None,)], "dep_delay int")
    assert distributions.delay_histogram(df).count() == 0


def test_box_stats_example(spark):
    df = spark.createDataFrame([("X", v) for v in (1, 2, 4, 10)], "carrier string, arr_delay int")
    r = distributions.box_stats(df).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 3.0, 5.5)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 10.0, 0)


def test_box_stats_outliers(spark):
    df = spark.createDataFrame([("X", v) for v in (1, 2, 3, 4, 5, 100)], "carrier string, arr_delay int")
    r = distributions.box_stats(df).first()
    assert r["whisker_hi"] == 5.0 and r["n_outliers"] == 1


SCORES = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]


def test_binary_metrics_example(spark):
    df = metrics.threshold_scores(spark.createDataFrame(SCORES, "label int, score double"))
    r = metrics.binary_metrics(df).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (1, 0, 1, 2)
    assert (r["accuracy"], r["precision"], r["recall"]) == (0.75, 1.0, 0.5)


def test_auc_example_counts_ties_half(spark):
    df = spark.createDataFrame(SCORES, "label int, score double")
    assert metrics.roc_auc_value(df) == 0.875


def test_auc_is_null_without_both_labels(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc_value(df) is None
    assert metrics.roc_auc_binned(df).first()["auc"] is None


def test_ratios_are_null_over_zero(spark):
    df = metrics.threshold_scores(spark.createDataFrame([(0, 0.1)], "label int, score double"))
    r = metrics.binary_metrics(df).first()
    assert r["precision"] is None and r["recall"] is None and r["accuracy"] == 1.0


def test_roc_curve_starts_at_one_and_never_rises(spark):
    df = spark.createDataFrame(SCORES, "label int, score double")
    rows = sorted(metrics.roc_curve(df).collect(), key=lambda r: r["threshold"])
    assert (rows[0]["tpr"], rows[0]["fpr"], rows[0]["n_at_or_above"]) == (1.0, 1.0, 4)
    assert all(a["tpr"] >= b["tpr"] and a["fpr"] >= b["fpr"] for a, b in zip(rows, rows[1:]))


def test_weekday_names_by_value(spark):
    df = spark.createDataFrame([(d, 1) for d in (0, 1, 7, 8)], "day_of_week int, dep_delay int")
    got = {r["day_of_week"]: r["day_name"] for r in summaries.delay_by_weekday(df).collect()}
    assert got == {0: None, 1: "Dimanche", 7: "Samedi", 8: None}


def test_shared_scale_keeps_sign_and_nulls_zero_divisor(spark):
    from skylane.operators import scaling

    df = spark.createDataFrame([("A", -4.0, -2.0), ("B", -1.0, None)], "carrier string, a double, b double")
    rows = {r["carrier"]: r for r in scaling.scale_by_shared_max(df, ["a", "b"]).collect()}
    assert rows["A"]["a_scaled"] == 4.0 and rows["B"]["b_scaled"] is None
    zero = spark.createDataFrame([("A", 0.0, 0.0)], "carrier string, a double, b double")
    assert scaling.scale_by_shared_max(zero, ["a", "b"]).first()["a_scaled"] is None


def test_min_max_null_when_constant(spark):
    from skylane.operators import scaling

    df = spark.createDataFrame([("A", 1.0, 3.0), ("B", 1.0, 5.0)], "carrier string, a double, b double")
    rows = {r["carrier"]: r for r in scaling.scale_min_max(df, ["a", "b"]).collect()}
    assert rows["A"]["a_scaled"] is None and rows["A"]["b_scaled"] == 0.0 and rows["B"]["b_scaled"] == 1.0


def test_airport_validation_rejects_all_copies_of_a_repeated_id(spark):
    rows = [(1, "A", "S1", "N1"), (1, "B", "S2", "N2"), (2, " ", "S3", "N3"), (3, "C", "S4", "N4"), (None, "D", "S5", "N5")]
    df = spark.createDataFrame(rows, "airport_id int, city string, state string, name string")
    valid = [r["airport_id"] for r in quality.valid_airports(df).where("valid").collect()]
    assert valid == [3]


def test_calendar_quality_always_six_issues(spark):
    df = spark.createDataFrame([], "day_of_month int, day_of_week int, flight_date date")
    rows = quality.calendar_quality(df).collect()
    assert len(rows) == 6 and all(r["n"] == 0 for r in rows)


def test_carrier_variants_trim_all_white_space(spark):
    df = spark.createDataFrame([("AB",), ("ab",), ("\tAB ",), ("CD",)], "carrier string")
    got = {r["variant"]: r["canonical"] for r in quality.carrier_code_variants(df).collect()}
    assert got == {"AB": "AB", "ab": "AB", "\tAB ": "AB"}
