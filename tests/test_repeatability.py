"""Loads, samples and models give the same results however their input arrives."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skylane.operators import features, metrics, models, sampling
from skylane.plans import feed_load, training
from skylane.sources import feed as feedlib
from skylane.sources.readers import csv_scan, read_flights, write_csv
from skylane.sources.schemas import FEED_SCHEMA
from skylane.sources.store import TableStore
from skylane.streaming import feed_stream

EARLY, LATE = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 3, 1)


def lines(spark, name, received_at, numbers, delay=5):
    """Made-up feed lines of one delivery."""
    rows = [(name, n, f"1,1,AA,10100,10200,0,{delay},2026-03-01", received_at) for n in numbers]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp").select(*FEED_SCHEMA.names)


def test_delivery_split_over_batches_keeps_every_line(spark, scratch_dir):
    sink = feed_stream.FeedStream(TableStore(spark, f"{scratch_dir}/split"))
    sink.write_batch(lines(spark, "aa_20260301_00000001.csv", EARLY, [1, 2, 3]), 0)
    sink.write_batch(lines(spark, "aa_20260301_00000001.csv", EARLY, [4, 5]), 1)
    assert sorted(r["line_no"] for r in sink.rows().collect()) == [1, 2, 3, 4, 5]
    assert [tuple(r)[2:4] for r in sink.daily_carrier_delay().collect()] == [(5, 0)]
    sink.compact()
    assert sink.rows().count() == 5 and sink.daily_carrier_delay().first()["n_flights"] == 5


def test_delivery_that_appears_after_a_run_is_loaded(spark, scratch_dir):
    loader = feed_load.IncrementalFeedLoad(TableStore(spark, f"{scratch_dir}/late"))
    feed = lines(spark, "aa_20260301_00000001.csv", LATE, [1, 2])
    assert loader.run(feed)
    feed = feed.union(lines(spark, "bb_20260301_00000001.csv", LATE, [1])).union(lines(spark, "cc_20260301_00000001.csv", EARLY, [1]))
    assert loader.run(feed)
    assert loader.run(feed) is None
    assert loader.current().count() == 4
    assert loader.compact() and loader.run(feed) is None and loader.current().count() == 4


def test_redelivery_replaces_the_earlier_one_after_compaction(spark, scratch_dir):
    loader = feed_load.IncrementalFeedLoad(TableStore(spark, f"{scratch_dir}/again"))
    first = lines(spark, "aa_20260301_00000001.csv", EARLY, [1, 2, 3])
    loader.run(first)
    feed = first.union(lines(spark, "aa_20260301_00000001.csv", LATE, [1, 2], delay=40))
    loader.run(feed)
    loader.compact()
    assert loader.run(feed) is None
    assert [r["arr_delay"] for r in loader.current().collect()] == [40, 40]


def test_sample_does_not_depend_on_partitioning(spark, sf001):
    flights = read_flights(spark, sf001)
    one = sorted(map(str, sampling.sample_rows(flights.coalesce(1)).collect()))
    assert one == sorted(map(str, sampling.sample_rows(flights.repartition(7)).collect()))
    assert 0.08 < len(one) / flights.count() < 0.12


def test_stored_model_keeps_its_carrier_index(spark, sf001, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/models")
    flights = read_flights(spark, sf001)
    training.save_linear_model(flights, store)
    counts = flights.where("carrier IS NOT NULL").groupBy("carrier").count().orderBy("count").collect()
    rare = counts[-3]["carrier"]
    whole = training.score_with_saved_model(flights.where(F.col("carrier") == rare), store)
    assert whole.select(F.col("features")[2]).distinct().first()[0] == 2.0


def test_one_class_training_gives_nine_metrics(spark, sf001, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/kept")
    on_time = read_flights(spark, sf001).where("arr_delay <= 15")
    rows = training.train_and_evaluate(on_time, store=store).collect()
    assert len(rows) == 9
    assert {r["metric"]: r["value"] for r in rows if r["model"] == "tree"}["auc"] is None
    assert training.load_model(store, training.LATE_TREE_MODEL).stages


@pytest.mark.parametrize("bucket", [1_000_000, 2])
def test_auc_leaves_out_nan_scores_at_any_bucket_size(spark, monkeypatch, bucket):
    monkeypatch.setattr(metrics, "ROWS_PER_BUCKET", bucket)
    rows = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 0), (float("nan"), 1), (None, 0)]
    scored = spark.createDataFrame(rows, "score double, label int")
    # Pairs won: 0.35 beats one of three, 0.8 beats two and ties one.
    assert metrics.roc_auc_value(scored) == pytest.approx((1 + 2.5) / 6)


def test_csv_round_trip_keeps_odd_text(spark, scratch_dir):
    rows = [("line\nbreak", 1), ("", 2), (None, 3), ('say "hi", twice', 4), (" padded ", 5), ("back\\slash\\", 6)]
    df = spark.createDataFrame(rows, "carrier string, n int")
    write_csv(df, f"{scratch_dir}/odd")
    back = csv_scan(spark, f"{scratch_dir}/odd", df.schema, line_breaks=True)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_seven_column_flights_file_is_recognised(spark, scratch_dir):
    header = "DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay"
    spark.createDataFrame([(header,), ("19,5,DL,11433,13303,-3,1",)], "value string").coalesce(1).write.text(f"{scratch_dir}/seven")
    df = csv_scan(spark, f"{scratch_dir}/seven")
    assert df.columns == ["day_of_month", "day_of_week", "carrier", "origin_airport_id", "dest_airport_id", "dep_delay", "arr_delay"]
    assert features.complete_feature_rows(df).count() == 1


@pytest.mark.parametrize(
    "line, kind, delay",
    [
        ("1,1,AA,10100,10200,0,12.99999999999999999,2026-03-01", "valid", 12),
        ("1,1,AA,10100,10200,0,-3.9,2026-03-01", "valid", -3),
        ("1\r,1,AA,10100,10200,0,5,2026-03-01", "rejected", None),
        ('1,1,"A A",10100,10200,0,5,2026-03-01', "valid", 5),
    ],
)
def test_decoder_on_rare_fields(spark, line, kind, delay):
    df = spark.createDataFrame([("f.csv", 2, line, EARLY)], "file_name string, line_no int, line string, received_at timestamp")
    row = feedlib.decode_lines(df).first()
    assert (row["kind"], row["arr_delay"]) == (kind, delay)
    assert row["carrier"] is None or '"' not in row["carrier"]


def test_nan_delay_is_unknown(spark):
    from skylane.functions.columns import late_label, late_label_nullable

    df = spark.createDataFrame([(float("nan"),), (16.0,), (15.0,)], "arr_delay double")
    assert [tuple(r) for r in df.select(late_label_nullable(), late_label()).collect()] == [(None, 0), (1, 1), (0, 0)]


def test_tree_scores_have_both_classes(spark):
    from pyspark.ml.linalg import Vectors

    rows = spark.createDataFrame([(Vectors.dense([float(i)] * 6), 0.0) for i in range(10)], ["features", "label"])
    scored = models.tree_score(models.tree_fit(rows, 2), rows).first()
    assert (scored["raw_1"], scored["probability_1"]) == (0.0, 0.0)
