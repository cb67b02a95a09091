"""One entry point per report: ``report(spark, tables_dir) -> DataFrame``.

Each reads the Parquet tables ``flights``, ``airports`` and ``flight_feed`` under
``tables_dir`` with declared schemas and composes the operators. Reports that
write tables keep them in the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane import session
from skylane.functions.columns import late_label, late_label_nullable, weekday_name
from skylane.operators import (
    cleaning,
    comparisons,
    distributions,
    drift,
    feed_reports,
    features,
    history,
    hotspots,
    joins,
    metrics,
    models,
    quality,
    sampling,
    scaling,
    summaries,
)
from skylane.plans import backtest, feed_load, figure_history, forecast, jobs, merged_flights, preparation, training
from skylane.sources import feed as feedlib
from skylane.sources.readers import csv_scan as csv_scan_reader
from skylane.sources.readers import read_airports, read_feed, read_flights, write_csv
from skylane.sources.schemas import CSV_HEADER, FEATURE_INPUTS, FLIGHTS_SCHEMA
from skylane.sources.store import TableStore, new_version


def _store(spark: SparkSession, job: str, tables_dir: str) -> TableStore:
    return TableStore(spark, session.store_root(spark, job, tables_dir))


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preparation.prepare_flights(read_flights(spark, tables_dir), read_airports(spark, tables_dir))


# -- preparation ----------------------------------------------------------------


def prepare_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the preparation job and return the stored cleaned table."""
    store = _store(spark, "prepare_flights", tables_dir)
    return preparation.run_preparation(read_flights(spark, tables_dir), read_airports(spark, tables_dir), store)


def delay_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: mean arrival delay per day of month and weekday of prepared flights."""
    return summaries.delay_by_calendar(_prepared(spark, tables_dir))


def flight_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(read_flights(spark, tables_dir))


def flight_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs of every raw flight with a label that stays NULL when arrival is unknown."""
    f = read_flights(spark, tables_dir)
    return f.select(*FEATURE_INPUTS, late_label_nullable("arr_delay").alias("label"))


def nonnegative_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_nonnegative_delay(read_flights(spark, tables_dir))


def total_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.total_delay(read_flights(spark, tables_dir))


def calendar_from_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.calendar_parts(read_flights(spark, tables_dir))


def preview_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.preview_rows(read_flights(spark, tables_dir), 5)


def distinct_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.distinct_values(read_flights(spark, tables_dir), "carrier")


def duplicate_flight_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_groups(read_flights(spark, tables_dir))


def calendar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.calendar_quality(read_flights(spark, tables_dir))


def carrier_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.carrier_code_variants(read_flights(spark, tables_dir))


def unmatched_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.unmatched_airports(read_flights(spark, tables_dir), read_airports(spark, tables_dir))


def load_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the airport dimension, store valid rows and the invalid count.

    Returns the stored valid rows. The report table ``airport_validation`` holds
    the numbers of valid and invalid rows.
    """
    store = _store(spark, "load_airports", tables_dir)
    checked = quality.valid_airports(read_airports(spark, tables_dir))
    version = store.write_version(checked, "airports_checked")
    checked = spark.read.parquet(store.version_path("airports_checked", version))
    report = checked.agg(
        F.count_if(F.col("valid")).cast("long").alias("n_valid"),
        F.count_if(~F.col("valid")).cast("long").alias("n_invalid"),
    )
    store.replace(report, "airport_validation")
    store.replace(checked.where("valid").drop("valid"), "airports")
    return store.read("airports")


# -- summaries over raw flights ---------------------------------------------------


def delay_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_by_weekday(read_flights(spark, tables_dir))


def delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_by_carrier(read_flights(spark, tables_dir))


def delay_by_weekday_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_by_weekday_carrier(read_flights(spark, tables_dir))


def carrier_weekday_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.carrier_weekday_matrix(read_flights(spark, tables_dir))


def delay_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = joins.join_airports(read_flights(spark, tables_dir), read_airports(spark, tables_dir), "origin")
    return summaries.delay_by_city(joined)


def delay_by_dest_city_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = joins.join_airports(read_flights(spark, tables_dir), read_airports(spark, tables_dir), "dest")
    return summaries.delay_by_dest_city_state(joined)


def carrier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = joins.join_airports(read_flights(spark, tables_dir), read_airports(spark, tables_dir), "origin")
    return summaries.carrier_profile(joined)


def sample_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_rows(read_flights(spark, tables_dir), 0.1, 42)


def split_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.split_rows(read_flights(spark, tables_dir), 0.8, 42)


def sampled_delay_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = sampling.sample_rows(read_flights(spark, tables_dir), 0.1, 42)
    return summaries.delay_by_city(joins.join_airports(sample, read_airports(spark, tables_dir), "origin"))


# -- summaries over prepared flights ------------------------------------------------


def late_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.late_rate_by_carrier(_prepared(spark, tables_dir))


def delay_by_origin_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_by_origin_airport(_prepared(spark, tables_dir))


def worst_origin_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_origin_airports(summaries.delay_by_origin_airport(_prepared(spark, tables_dir)))


def route_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.route_delay(_prepared(spark, tables_dir))


def delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_by_state(_prepared(spark, tables_dir))


def daily_flight_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_flight_volume(_prepared(spark, tables_dir))


def delay_by_flight_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_by_flight_date(_prepared(spark, tables_dir))


def monthly_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_delay_trend(_prepared(spark, tables_dir))


# -- distributions ------------------------------------------------------------------


def dep_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.delay_histogram(read_flights(spark, tables_dir), "dep_delay", 20)


def delay_points_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.delay_points_by_day(read_flights(spark, tables_dir))


def delay_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.delay_pair_density(read_flights(spark, tables_dir), 1)


def delay_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.delay_correlation(read_flights(spark, tables_dir))


def arrival_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.box_stats(read_flights(spark, tables_dir), "carrier", "arr_delay")


def approx_arrival_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_quantiles(read_flights(spark, tables_dir), "carrier", "arr_delay")


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_distinct_pairs(read_flights(spark, tables_dir))


# -- scaled carrier series --------------------------------------------------------------


def _shared_scale(by_carrier: DataFrame) -> DataFrame:
    return scaling.scale_by_shared_max(
        by_carrier, ["avg_dep_delay", "avg_arr_delay"], names=["dep_scaled", "arr_scaled"]
    )


def _profile_min_max(profile: DataFrame) -> DataFrame:
    return scaling.scale_min_max(
        profile,
        ["avg_dep_delay", "avg_arr_delay", "avg_airport_id"],
        names=["dep_scaled", "arr_scaled", "airport_id_scaled"],
    ).select("carrier", "dep_scaled", "arr_scaled", "airport_id_scaled")


def carrier_delay_shared_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _shared_scale(summaries.delay_by_carrier(read_flights(spark, tables_dir)).checkpoint(eager=True))


def _saved_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per carrier, checkpointed so that scaling doesn't aggregate the flights again."""
    joined = joins.join_airports(read_flights(spark, tables_dir), read_airports(spark, tables_dir), "origin")
    return summaries.carrier_profile(joined).checkpoint(eager=True)


def carrier_profile_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile_min_max(_saved_profile(spark, tables_dir))


def carrier_radar_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both radar-chart series, one row per carrier and metric (NULL values kept)."""
    profile = _saved_profile(spark, tables_dir)
    shared = _shared_scale(profile).select(
        "carrier", F.col("dep_scaled").alias("dep_shared"), F.col("arr_scaled").alias("arr_shared")
    )
    minmax = _profile_min_max(profile).select(
        "carrier",
        F.col("dep_scaled").alias("dep_minmax"),
        F.col("arr_scaled").alias("arr_minmax"),
        F.col("airport_id_scaled").alias("airport_id_minmax"),
    )
    wide = shared.join(minmax, "carrier", "full")
    metrics = ["dep_shared", "arr_shared", "dep_minmax", "arr_minmax", "airport_id_minmax"]
    return scaling.long_form(wide, "carrier", {m: m for m in metrics})


# -- scores of the stand-in delay predictor -------------------------------------------------


def _scored(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return metrics.threshold_scores(metrics.delay_score_rows(read_flights(spark, tables_dir), keep=keep))


def score_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_scored(spark, tables_dir))


def score_binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.binary_metrics(_scored(spark, tables_dir))


def score_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(_scored(spark, tables_dir))


def metrics_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored(spark, tables_dir, keep=("carrier",)).where(F.col("carrier").isNotNull())
    return metrics.binary_metrics(scored, by=["carrier"])


def score_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, tables_dir))


def score_roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc_binned(_scored(spark, tables_dir))


def score_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_curve(_scored(spark, tables_dir))


# -- delivered flight files -----------------------------------------------------------------


def ingest_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the latest delivery of each file; store typed rows and rejected lines."""
    store = _store(spark, "ingest_flight_files", tables_dir)
    return feed_load.run_batch_ingest(read_feed(spark, tables_dir), store)


def quarantine_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlib.rejected_lines(feedlib.decode_lines(feedlib.latest_lines(read_feed(spark, tables_dir))))


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.file_audit(read_feed(spark, tables_dir))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.redelivery_changes(read_feed(spark, tables_dir))


def _feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedlib.typed_rows(feedlib.decode_lines(feedlib.latest_lines(read_feed(spark, tables_dir))))


def late_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.late_delivery_days(_feed_rows(spark, tables_dir))


def feed_carrier_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.carrier_mismatch(_feed_rows(spark, tables_dir))


def feed_prepared_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation job fed from delivered files; stores quarantine and cleaned table."""
    store = _store(spark, "feed_prepared_flights", tables_dir)
    return feed_load.run_feed_preparation(read_feed(spark, tables_dir), read_airports(spark, tables_dir), store)


def incremental_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed run by run into a persistent table; return the current rows.

    Runs are cut every 91 days of arrival time and a last run takes the rest;
    once caught up, runs of similar size are merged, so the returned view reads few.
    Rerunning finds nothing new and returns the same rows.
    """
    store = _store(spark, "incremental_feed_load", tables_dir)
    loader = feed_load.IncrementalFeedLoad(store)
    feed = read_feed(spark, tables_dir)
    for cutoff in feed_load.run_cutoffs(feed):
        loader.run(feed, until=cutoff)
    loader.run(feed)
    loader.compact()
    return loader.current()


# -- models ----------------------------------------------------------------------------------


def carrier_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.carrier_index_table(read_flights(spark, tables_dir))


def model_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_rows_table(training.model_feature_rows(read_flights(spark, tables_dir)))


def linear_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.linear_delay_model(read_flights(spark, tables_dir))


def saved_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the linear model, then load the stored copy and score with it."""
    store = _store(spark, "saved_model_scoring", tables_dir)
    flights = read_flights(spark, tables_dir)
    training.save_linear_model(flights, store)
    return training.score_with_saved_model(flights, store)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.train_and_evaluate(read_flights(spark, tables_dir), store=_store(spark, "train_and_evaluate", tables_dir))


def decision_tree_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.decision_tree_model(read_flights(spark, tables_dir))


def tree_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.tree_test_predictions(read_flights(spark, tables_dir))


def logistic_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.logistic_delay_model(read_flights(spark, tables_dir))


def departure_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.departure_delay_model(read_flights(spark, tables_dir))


# -- multi-table jobs --------------------------------------------------------------------------


def daily_delay_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "daily_delay_run", tables_dir)
    return jobs.daily_delay_run(read_flights(spark, tables_dir), read_airports(spark, tables_dir), store)


def chart_tables_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "chart_tables_export", tables_dir)
    return jobs.chart_tables_export(read_flights(spark, tables_dir), read_airports(spark, tables_dir), store)


def delay_by_normalized_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.delay_by_normalized_carrier(_prepared(spark, tables_dir))


def late_share_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.late_share_by_origin(_prepared(spark, tables_dir))


# -- single operators over whole tables -------------------------------------------------------


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of flights through headed CSV files read with the declared schema."""
    store = _store(spark, "csv_scan", tables_dir)
    version = new_version()
    path = store.version_path("flights_csv", version)
    write_csv(read_flights(spark, tables_dir).toDF(*CSV_HEADER), path)
    store.commit("flights_csv", version, n_rows=0)
    return csv_scan_reader(spark, path, FLIGHTS_SCHEMA, line_breaks=True)


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights written to a new Parquet table version and read back."""
    store = _store(spark, "parquet_sink", tables_dir)
    store.replace(read_flights(spark, tables_dir), "flights_copy")
    return store.read("flights_copy")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count(read_flights(spark, tables_dir))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_duplicates(read_flights(spark, tables_dir))


def filter_calendar_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_calendar_bounds(read_flights(spark, tables_dir))


def fill_missing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_missing_delay(read_flights(spark, tables_dir), ["arr_delay"], 0)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.project_columns(read_flights(spark, tables_dir), FEATURE_INPUTS)


def label_null_as_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = read_flights(spark, tables_dir)
    return f.select(*FEATURE_INPUTS, late_label("arr_delay").alias("label"))


def weekday_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flights(spark, tables_dir).withColumn("day_name", weekday_name("day_of_week"))


def join_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.join_airports(read_flights(spark, tables_dir), read_airports(spark, tables_dir), "origin")


def linear_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every model feature row under the least-squares model fitted on them."""
    rows = training.model_feature_rows(read_flights(spark, tables_dir)).checkpoint(eager=True)
    scored = models.linear_score(models.linear_fit(rows), rows)
    return scored.select("label", vector_to_array("features").alias("features"), "score", "prediction")


def threshold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir)


def confusion_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_cells(_scored(spark, tables_dir))


def route_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.route_delay_quantiles(_prepared(spark, tables_dir))


def delivery_latency_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.delivery_latency_by_carrier(read_feed(spark, tables_dir))


# -- delivered flights and models ----------------------------------------------------------------


def carrier_delay_like_for_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.carrier_delay_like_for_like(_prepared(spark, tables_dir))


def delay_factor_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.delay_factor_strength(read_flights(spark, tables_dir))


def merge_delivered_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with the delivered ones merged in, run by run as they arrive; later deliveries correct earlier runs."""
    store = _store(spark, "merge_delivered_flights", tables_dir)
    flights, feed = read_flights(spark, tables_dir), read_feed(spark, tables_dir)
    for cutoff in feed_load.run_cutoffs(feed, every_days=182):
        merged_flights.merge_delivered_flights(flights, feed.where(F.col("received_at") <= F.lit(cutoff)), store)
    return merged_flights.merge_delivered_flights(flights, feed, store)


def monthly_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.monthly_model_backtest(read_flights(spark, tables_dir))


def choose_late_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.choose_late_model(read_flights(spark, tables_dir), _store(spark, "choose_late_model", tables_dir))


def forecast_delivered_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from flights, store the model, and forecast every delivered flight with the stored copy."""
    store = _store(spark, "forecast_delivered_flights", tables_dir)
    forecast.train_forecast(read_flights(spark, tables_dir), store)
    return forecast.forecast_flights(_feed_rows(spark, tables_dir), store, ["file_name", "line_no"])


def score_delivered_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the linear model, then score delivered flights with the stored copy alone."""
    store = _store(spark, "score_delivered_flights", tables_dir)
    training.save_linear_model(read_flights(spark, tables_dir), store)
    return training.score_delivered_rows(_feed_rows(spark, tables_dir), store)


def flight_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.flight_history_features(read_flights(spark, tables_dir))


def late_arrival_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspots.late_arrival_hotspots(_prepared(spark, tables_dir))


def delivered_flight_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.delivered_flight_drift(read_flights(spark, tables_dir), _feed_rows(spark, tables_dir))


def delay_figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the daily figures, recorded in several goes as deliveries arrive."""
    store = _store(spark, "delay_figure_history", tables_dir)
    feed = read_feed(spark, tables_dir)
    for cutoff in feed_load.run_cutoffs(feed, every_days=182):
        figure_history.record_delay_figures(feed, store, until=cutoff.date())
    return figure_history.record_delay_figures(feed, store)
