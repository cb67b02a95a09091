"""What keeps a task's memory and the number of passes bounded as tables grow."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from skylane import session
from skylane.operators import metrics, models
from skylane.plans import forecast, merged_flights, reports, training
from skylane.sources import feed
from skylane.sources.readers import csv_scan, read_feed, read_flights
from skylane.sources.schemas import FEED_SCHEMA, FLIGHTS_SCHEMA
from skylane.sources.store import TableStore

SPLIT = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Reports that count or compare whole flight rows, which fills a task's memory with the rows that it reads.
WHOLE_ROW_REPORTS = [
    "daily_delay_run",
    "decision_tree_model",
    "duplicate_flight_groups",
    "sampled_delay_by_city",
    "split_flights",
    "tree_test_predictions",
    "drop_duplicates",
    "prepare_flights",
    "delay_by_calendar",
    "delay_by_flight_date",
    "delay_by_normalized_carrier",
    "delay_by_state",
    "late_rate_by_carrier",
]

# Reports whose whole rows also meet after a shuffle, where the default size of tasks lets these grow with the table.
SHUFFLED_ROW_REPORTS = [
    "decision_tree_model",
    "duplicate_flight_groups",
    "sampled_delay_by_city",
    "split_flights",
    "tree_test_predictions",
    "drop_duplicates",
    "prepare_flights",
    "delay_by_calendar",
    "delay_by_flight_date",
    "delay_by_normalized_carrier",
    "delay_by_state",
    "late_rate_by_carrier",
]


def test_fits_read_compact_files(spark, sf001):
    _, train, test = training.split_features(read_flights(spark, sf001))
    assert train.inputFiles() and test.inputFiles()


@pytest.fixture()
def default_split(spark):
    before = spark.conf.get(SPLIT)
    spark.conf.unset(SPLIT)
    yield
    spark.conf.set(SPLIT, before)


@pytest.mark.parametrize("report", WHOLE_ROW_REPORTS)
def test_whole_row_reports_read_in_small_tasks(spark, sf001, default_split, report):
    getattr(reports, report)(spark, sf001)
    assert int(spark.conf.get(SPLIT)) == session.SCAN_SPLIT_BYTES


@pytest.fixture()
def default_shuffle(spark):
    before = spark.conf.get(SHUFFLE_SIZE)
    spark.conf.unset(SHUFFLE_SIZE)
    yield
    spark.conf.set(SHUFFLE_SIZE, before)


@pytest.mark.parametrize("report", SHUFFLED_ROW_REPORTS)
def test_whole_rows_are_shuffled_to_small_tasks(spark, sf001, default_shuffle, report):
    getattr(reports, report)(spark, sf001)
    assert int(spark.conf.get(SHUFFLE_SIZE)) == session.SHUFFLE_TASK_BYTES


def test_smaller_shuffle_tasks_stay(spark, sf001, default_shuffle):
    spark.conf.set(SHUFFLE_SIZE, "1m")
    read_flights(spark, sf001)
    assert spark.conf.get(SHUFFLE_SIZE) == "1m"


def test_a_smaller_split_stays(spark, sf001, default_split):
    spark.conf.set(SPLIT, "1m")
    read_flights(spark, sf001)
    assert spark.conf.get(SPLIT) == "1m"


def test_csv_files_are_read_in_small_tasks(spark, scratch_dir, default_split):
    path = os.path.join(scratch_dir, "flights")
    spark.createDataFrame([(1, 2, "AA", 3, 4, 5, 6, None)], FLIGHTS_SCHEMA).write.csv(path, header=True)
    assert csv_scan(spark, path, FLIGHTS_SCHEMA).count() == 1
    assert int(spark.conf.get(SPLIT)) == session.SCAN_SPLIT_BYTES


def test_delivered_rows_are_compared_without_a_join(spark):
    rows = [(1, 2, "AA", 3, 4, 5, None, None), (1, 2, "AA", 3, 4, 5, None, None), (1, 2, None, 3, 4, 5, 6, None)]
    delivered, flights = spark.createDataFrame(rows, FLIGHTS_SCHEMA), spark.createDataFrame(rows[2:], FLIGHTS_SCHEMA)
    new = merged_flights._without(delivered, flights)
    assert [tuple(r) for r in new.collect()] == rows[:1]
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_stages_only_what_it_fits_on(spark, sf001, scratch_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(forecast, "fit_weights", lambda rows, *a, f=forecast.fit_weights: seen.append(rows) or f(rows, *a))
    forecast.train_forecast(read_flights(spark, sf001).withColumn("note", F.lit("x")), TableStore(spark, scratch_dir))
    assert seen[0].inputFiles() and not {"note", "carrier", "fold"} & set(seen[0].columns)


def test_tree_needs_no_pass_for_the_number_of_classes(spark, sf001):
    _, train, _ = training.split_features(read_flights(spark, sf001))
    assert models.tree_fit(train.where("label = 0"), 50).numClasses == 2


def test_lines_are_split_in_compiled_code(spark, sf001):
    plan = feed.decode_lines(read_feed(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "regexp_replace" not in plan


def test_logistic_scores_need_no_vectors(spark, sf001):
    _, train, _ = training.split_features(read_flights(spark, sf001))
    model = models.logistic_fit(train)
    expected = model.transform(train).withColumn("expected", vector_to_array("probability")[1])
    scored = models.logistic_score(model, expected.drop("features", "rawPrediction", "probability", "prediction"))
    assert scored.count() and scored.where(F.abs(F.col("p") - F.col("expected")) > 1e-12).isEmpty()


def test_score_summary_equals_separate_passes(spark):
    rows = spark.createDataFrame([(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.9, 0), (0.9, 1), (0.9, 1)], "score double, label int")
    found = metrics.score_summary(rows, {"n": F.sum(F.col("pos") + F.col("neg")), "log_loss": models.log_loss()})
    loss = rows.agg(-F.avg(F.when(F.col("label") == 1, F.log("score")).otherwise(F.log(1 - F.col("score"))))).first()[0]
    assert found == {"auc": pytest.approx(metrics.roc_auc_value(rows)), "n": 7, "log_loss": pytest.approx(loss)}
    assert metrics.score_summary(rows.where("label = 1"), {})["auc"] is None


def test_dates_in_lines_are_cast(spark, sf001):
    lines = feed.decode_lines(read_feed(spark, sf001))
    assert "gettimestamp" not in lines._jdf.queryExecution().optimizedPlan().toString()
    days = ["0000-01-01", "1582-10-10", "2021-02-29", "2020-02-29", "2020-2-9"]
    made_up = spark.createDataFrame([("f", 2, f"1,2,AA,3,4,5,6,{day}", None) for day in days], FEED_SCHEMA)
    assert [r["kind"] for r in feed.decode_lines(made_up).select("kind").collect()] == ["valid", "valid", "rejected", "valid", "rejected"]
