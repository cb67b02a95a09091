"""Laws that must hold for sampling, splitting, binning, joins and metrics."""

import math
from collections import Counter

from pyspark.sql import functions as F

from skylane.operators import distributions, joins, metrics, sampling
from skylane.sources.readers import read_airports, read_flights
from skylane.sources.schemas import FLIGHT_COLUMNS


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_split_is_complete_disjoint_and_partition_independent(spark, sf01):
    flights = read_flights(spark, sf01)
    a = sampling.split_rows(flights)
    b = sampling.split_rows(flights.repartition(7).orderBy(F.rand(3)))
    ma, mb = _multiset(a), _multiset(b)
    assert ma == mb
    assert Counter(r[:-1] for r in a.collect()) == _multiset(flights)
    n = flights.count()
    n_train = sum(c for k, c in ma.items() if k[-1] == "train")
    assert abs(n_train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_copies_of_one_row_split_independently(spark):
    df = spark.createDataFrame([(1, 2)] * 5000, "a int, b int")
    counts = Counter(r["split"] for r in sampling.split_rows(df).collect())
    assert sum(counts.values()) == 5000
    assert abs(counts["train"] - 4000) <= 4 * math.sqrt(0.16 * 5000) + 1


def test_heavily_repeated_row_is_regenerated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPY_CHUNK", 7)
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 3, "a int")
    out = sampling.split_rows(df)
    assert Counter(r["a"] for r in out.collect()) == {1: 50, 2: 3}


def test_sample_is_sub_multiset_near_ten_percent(spark, sf01):
    flights = read_flights(spark, sf01)
    s = sampling.sample_rows(flights)
    full, part = _multiset(flights), _multiset(s)
    assert all(full[k] >= c for k, c in part.items())
    n = flights.count()
    assert abs(sum(part.values()) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert _multiset(sampling.sample_rows(flights)) == part


def test_histogram_bins_sum_to_non_null_count(spark, sf01):
    flights = read_flights(spark, sf01)
    rows = distributions.delay_histogram(flights).collect()
    assert [r["bin"] for r in rows] == list(range(20))
    assert sum(r["n"] for r in rows) == flights.where(F.col("dep_delay").isNotNull()).count()


def test_confusion_cells_sum_to_rows(spark, sf01):
    scored = metrics.threshold_scores(metrics.delay_score_rows(read_flights(spark, sf01)))
    r = metrics.confusion_cells(scored).first()
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == scored.count()


def test_airport_join_preserves_row_count(spark, sf01):
    flights = read_flights(spark, sf01)
    assert joins.join_airports(flights, read_airports(spark, sf01)).count() == flights.count()


def test_duplicate_groups_law(spark, sf01):
    from skylane.operators import quality

    flights = read_flights(spark, sf01)
    extra = quality.duplicate_groups(flights).agg(F.sum(F.col("n_copies") - 1)).first()[0] or 0
    assert flights.count() - extra == flights.distinct().count()


def test_pair_density_sums_to_complete_pairs(spark, sf01):
    flights = read_flights(spark, sf01)
    total = distributions.delay_pair_density(flights).agg(F.sum("n")).first()[0]
    assert total == flights.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()).count()


def test_prefix_sums_across_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(metrics, "ROWS_PER_BUCKET", 10)
    df = spark.range(0, 300).select(F.col("id").cast("double").alias("score"), F.lit(1).alias("pos"))
    out, totals = metrics.exclusive_prefix_sums(df, "score", ["pos"])
    got = {r["score"]: r["pos_below"] for r in out.collect()}
    assert totals == {"pos": 300} and all(got[float(i)] == i for i in range(300))


def test_auc_matches_brute_force_pairs(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 9))) for _ in range(300)]
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "label int, score double")
    assert abs(metrics.roc_auc_value(df) - brute) < 1e-12
    assert abs(metrics.roc_auc_binned(df).first()["auc"] - brute) < 0.01


def test_feature_columns_in_flight_order():
    assert FLIGHT_COLUMNS[:2] == ["day_of_month", "day_of_week"]
