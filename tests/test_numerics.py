"""Summaries checked against pandas and NumPy on the same rows."""

import numpy as np
import pandas as pd
import pytest

from skylane.operators import distributions, summaries
from skylane.plans import training
from skylane.sources.readers import read_flights


@pytest.fixture(scope="module")
def pdf(spark, sf01):
    return pd.read_parquet(f"{sf01}/flights.parquet")


def test_delay_by_carrier_matches_pandas(spark, sf01, pdf):
    got = {r["carrier"]: (r["avg_dep_delay"], r["avg_arr_delay"]) for r in summaries.delay_by_carrier(read_flights(spark, sf01)).collect()}
    exp = pdf.groupby("carrier")[["dep_delay", "arr_delay"]].mean()
    assert set(got) == set(exp.index)
    for c, (d, a) in got.items():
        assert d == pytest.approx(exp.loc[c, "dep_delay"]) and a == pytest.approx(exp.loc[c, "arr_delay"])


def test_weekday_carrier_matches_pandas(spark, sf01, pdf):
    got = summaries.delay_by_weekday_carrier(read_flights(spark, sf01)).count()
    assert got == len(pdf.dropna(subset=["day_of_week", "carrier"]).groupby(["day_of_week", "carrier"]))


def test_box_quartiles_match_numpy(spark, sf01, pdf):
    got = {r["carrier"]: r for r in distributions.box_stats(read_flights(spark, sf01)).collect()}
    for carrier, grp in pdf.dropna(subset=["carrier", "arr_delay"]).groupby("carrier"):
        q1, med, q3 = np.percentile(grp["arr_delay"].to_numpy(dtype=float), [25, 50, 75])
        r = got[carrier]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))


def test_histogram_counts_match_numpy_away_from_edges(spark, sf01, pdf):
    rows = distributions.delay_histogram(read_flights(spark, sf01)).collect()
    counts, _ = np.histogram(pdf["dep_delay"].dropna().to_numpy(dtype=float), bins=20)
    assert sum(abs(r["n"] - c) for r, c in zip(rows, counts)) <= 2


def test_correlation_matches_numpy(spark, sf01, pdf):
    r = distributions.delay_correlation(read_flights(spark, sf01)).first()
    both = pdf.dropna(subset=["dep_delay", "arr_delay"])
    assert r["n"] == len(both)
    assert r["pearson_r"] == pytest.approx(np.corrcoef(both["dep_delay"], both["arr_delay"])[0, 1])


def test_linear_coefficients_match_lstsq(spark, sf01):
    flights = read_flights(spark, sf01)
    rows = training.model_feature_rows(flights).select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)
    got = [r["coefficient"] for r in training.linear_delay_model(flights).collect()]
    assert got == pytest.approx(list(beta), rel=1e-6, abs=1e-9)


def test_approx_quantiles_within_rank_bound(spark, sf01, pdf):
    got = distributions.approx_quantiles(read_flights(spark, sf01)).collect()
    for r in got:
        v = np.sort(pdf.loc[pdf["carrier"] == r["carrier"], "arr_delay"].dropna().to_numpy())
        n = len(v)
        assert r["n"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = np.searchsorted(v, r[name], "left") + 1, np.searchsorted(v, r[name], "right")
            assert lo <= hi, "value must be one of the carrier's values"
            assert hi >= p * n - (0.01 * n + 1) and lo <= p * n + (0.01 * n + 1)


def test_approx_distinct_routes_within_bound(spark, sf01, pdf):
    got = {r["carrier"]: r for r in distributions.approx_distinct_pairs(read_flights(spark, sf01)).collect()}
    exact = pdf.dropna(subset=["carrier"]).groupby("carrier")[["origin_airport_id", "dest_airport_id"]].apply(
        lambda g: len(g.drop_duplicates())
    )
    for c, e in exact.items():
        r = got[c]
        if e < 100:
            assert r["n_routes"] == e
        else:
            assert np.floor(0.95 * e) <= r["n_routes"] <= np.ceil(1.05 * e)


def test_route_quantiles_within_rank_bound(spark, sf01):
    from skylane.plans import reports

    got = reports.route_delay_quantiles(spark, sf01).collect()
    prepared = reports.prepare_flights(spark, sf01).select("origin_airport_id", "dest_airport_id", "arr_delay").toPandas()
    groups = {k: np.sort(g["arr_delay"].to_numpy()) for k, g in prepared.groupby(["origin_airport_id", "dest_airport_id"])}
    assert {(r["origin_airport_id"], r["dest_airport_id"]) for r in got} == {k for k, v in groups.items() if len(v) >= 50}
    for r in got:
        v = groups[(r["origin_airport_id"], r["dest_airport_id"])]
        n = len(v)
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = np.searchsorted(v, r[name], "left") + 1, np.searchsorted(v, r[name], "right")
            assert lo <= hi and hi >= p * n - (0.01 * n + 1) and lo <= p * n + (0.01 * n + 1)
