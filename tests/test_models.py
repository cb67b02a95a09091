"""Model fits, scoring, save and load, and the acceptance bounds of each job."""

import pytest
from pyspark.sql import functions as F

from skylane.operators import features, models
from skylane.plans import training
from skylane.sources.readers import read_flights
from skylane.sources.schemas import FLIGHTS_SCHEMA
from skylane.sources.store import TableStore



def test_train_and_evaluate_meets_bounds(spark, sf01):
    flights = read_flights(spark, sf01)
    fitted = training.fit_models(flights)
    out = {(r["model"], r["split"], r["metric"]): r["value"] for r in training.evaluate(fitted).collect()}
    assert len(out) == 9
    assert all(v is None or 0.0 <= v <= 1.0 for v in out.values())
    majority = max(fitted.test.agg(F.avg("label")).first()[0], 1 - fitted.test.agg(F.avg("label")).first()[0])
    assert out[("tree", "test", "auc")] >= 0.8
    assert out[("tree", "test", "accuracy")] >= majority - 0.01
    assert out[("linear", "test", "accuracy")] >= majority - 0.01
    assert fitted.tree.depth <= 5 and fitted.tree.getMaxBins() > len(fitted.indexer.labels)


def test_indexer_is_fitted_on_training_rows_only(spark, sf01):
    fitted = training.fit_models(read_flights(spark, sf01))
    train_carriers = {r[0] for r in fitted.train.select("carrier_index").distinct().collect()}
    assert max(train_carriers) < len(fitted.indexer.labels)


def test_tree_learns_a_separable_table(spark):
    rows = [(d, 1, "AA", 1, 2, dep, 100 if dep > 30 else 0, None) for d in range(1, 29) for dep in (0, 10, 50, 90)]
    df = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    indexer = features.fit_carrier_indexer(df, "keep")
    data = features.assemble(df, indexer)
    tree = models.tree_fit(data, len(indexer.labels) + 1)
    scored = models.tree_score(tree, data)
    assert scored.where(F.col("label") != F.col("prediction")).count() == 0


def test_saved_model_scores_equal_fresh_scores(spark, sf001, scratch_dir):
    flights = read_flights(spark, sf001)
    store = TableStore(spark, f"{scratch_dir}/models")
    training.save_linear_model(flights, store)
    loaded = training.score_with_saved_model(flights, store)
    fresh = models.linear_score(models.linear_fit(training.model_feature_rows(flights)), training.model_feature_rows(flights))
    a = sorted(r["score"] for r in loaded.collect())
    b = sorted(r["score"] for r in fresh.collect())
    assert a == pytest.approx(b, abs=1e-9)
    training.save_linear_model(flights, store)
    assert training.score_with_saved_model(flights, store).count() == loaded.count()


def test_logistic_model_meets_bounds(spark, sf01):
    out = {(r["split"], r["metric"]): r["value"] for r in training.logistic_delay_model(read_flights(spark, sf01)).collect()}
    assert out[("test", "auc")] >= 0.8
    flights = read_flights(spark, sf01)
    _, train, test = training.split_features(flights, indexer=features.fit_carrier_indexer(flights))
    p = train.agg(F.avg("label")).first()[0]
    q = test.agg(F.avg("label")).first()[0]
    import math

    base_loss = -(q * math.log(p) + (1 - q) * math.log(1 - p))
    assert out[("test", "log_loss")] < base_loss
    assert out[("test", "accuracy")] >= max(q, 1 - q) - 0.01


def test_departure_model_beats_mean(spark, sf01):
    out = {(r["split"], r["metric"]): r["value"] for r in training.departure_delay_model(read_flights(spark, sf01)).collect()}
    assert len(out) == 6
    assert out[("test", "rmse")] <= out[("test", "baseline_rmse")]


def test_decision_tree_description(spark, sf001):
    rows = training.decision_tree_model(read_flights(spark, sf001)).collect()
    assert [r["feature"] for r in rows][:2] == ["day_of_month", "day_of_week"]
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)


def test_tree_predictions_columns(spark, sf001):
    df = training.tree_test_predictions(read_flights(spark, sf001))
    assert df.columns == ["label", "raw_0", "raw_1", "probability_1", "prediction"]
    r = df.first()
    assert r["probability_1"] == pytest.approx(r["raw_1"] / (r["raw_0"] + r["raw_1"]))


def test_tree_predicts_the_same_after_save_and_load(spark, sf001, scratch_dir):
    from pyspark.ml.classification import DecisionTreeClassificationModel

    fitted = training.fit_models(read_flights(spark, sf001))
    path = f"{scratch_dir}/tree"
    fitted.tree.write().save(path)
    loaded = DecisionTreeClassificationModel.load(path)
    a = sorted(tuple(r) for r in models.tree_score(fitted.tree, fitted.test).select("raw_0", "raw_1", "prediction").collect())
    b = sorted(tuple(r) for r in models.tree_score(loaded, fitted.test).select("raw_0", "raw_1", "prediction").collect())
    assert a == b


def test_tree_beats_the_majority_class(spark, sf001):
    fitted = training.fit_models(read_flights(spark, sf001))
    scored = models.tree_score(fitted.tree, fitted.test)
    share = fitted.test.agg(F.avg("label")).first()[0]
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > max(share, 1 - share)
