"""Demand model: indexing, split, least squares and elastic net against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import demand as D
from forecourt.schema import DEMAND


@pytest.fixture(scope="module")
def observations(spark):
    # Made-up daily observations, with a NULL day, a misspelt day, a repeat and a NULL label.
    rng = np.random.default_rng(7)
    days = ["Monday", "Sunday", "Saturday", "Tueday", "monday ", None]
    rows = []
    for i in range(240):
        day = days[i % len(days)]
        disc = float(rng.choice([0, 2.5, 5, 7.5, 10]))
        tot = int(rng.integers(30, 180))
        indoor = int(tot * rng.uniform(0.3, 0.9))
        qty = int(5 + 0.8 * disc + 0.4 * tot + 0.2 * indoor + rng.normal(0, 3))
        rows.append((f"s{i % 3}", f"2026-01-{i % 28 + 1:02d}-{i}", qty, disc, tot, day, indoor))
    rows.append(rows[0])
    rows.append(("s0", "2026-02-01", None, 1.0, 50, "Monday", 20))
    return spark.createDataFrame(rows, DEMAND)


def test_index_is_by_frequency_then_value(observations):
    idx = D.index_category(observations).select("Day", "DayVal").distinct().collect()
    got = {r.Day: r.DayVal for r in idx}
    assert got[None] is None
    counts = observations.where(F.col("Day").isNotNull()).groupBy("Day").count().collect()
    order = sorted(counts, key=lambda r: (-r["count"], r.Day))
    assert [got[r.Day] for r in order] == [float(i) for i in range(len(order))]


def test_split_is_disjoint_complete_and_stable(observations):
    feats = D.assemble_features(D.index_category(observations))
    a = D.train_holdout_split(feats).select("site_id", "Date", "holdout")
    b = D.train_holdout_split(feats.repartition(7)).select("site_id", "Date", "holdout")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == feats.count()


def _train(observations):
    feats = D.train_holdout_split(D.assemble_features(D.index_category(observations)))
    return feats, feats.where(~F.col("holdout"))


def _design(train):
    pdf = train.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in D.FEATURE_COLS])
    return x, pdf["label"].to_numpy()


def test_least_squares_matches_numpy(observations):
    feats, train = _train(observations)
    x, y = _design(train)
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    model = D.fit_demand_model(train)
    got = np.array([model.intercept, *model.coefficients])
    assert np.allclose(got, want, rtol=1e-6, atol=1e-8)
    stats = D.gram_statistics(train).toPandas().iloc[0]
    assert np.allclose(D.solve_least_squares(stats), want, rtol=1e-6, atol=1e-8)


def test_predictions_follow_the_model(observations):
    feats, train = _train(observations)
    model = D.fit_demand_model(train)
    pred = D.predict_demand(model, feats).toPandas()
    mllib = model.transform(D._vectors(feats)).select("prediction").toPandas()
    assert np.allclose(np.sort(pred["prediction"]), np.sort(mllib["prediction"]), rtol=1e-9)


def _minimise_elastic_net(x, y, reg, alpha):
    """Coordinate descent on centred columns, until nothing moves."""
    xc, yc, b = x - x.mean(0), y - y.mean(), np.zeros(x.shape[1])
    cov, own = xc.T @ xc / len(y), xc.T @ yc / len(y)
    for _ in range(100_000):
        before = b.copy()
        for j in range(len(b)):
            rho = own[j] - cov[j] @ b + cov[j, j] * b[j]
            b[j] = np.sign(rho) * max(abs(rho) - reg * alpha, 0) / (cov[j, j] + reg * (1 - alpha))
        if np.allclose(b, before, rtol=1e-14, atol=1e-15):
            break
    return np.array([y.mean() - x.mean(0) @ b, *b])


def test_elastic_net_finds_the_minimum(observations):
    _, train = _train(observations)
    x, y = _design(train)
    got = D.elastic_net_coefficients(train, 0.1, 0.5).toPandas().iloc[0].to_numpy()
    assert np.allclose(got, _minimise_elastic_net(x[:, 1:], y, 0.1, 0.5), rtol=1e-5, atol=1e-7)


def test_metrics_of_empty_holdout_are_null(spark):
    empty = spark.createDataFrame([], "site_id string, Date string, label double, prediction double")
    r = D.model_metrics(empty).first()
    assert r.n == 0 and r.rmse is None and r.r2 is None


def test_per_site_models(observations):
    feats = D.train_holdout_split(D.assemble_features(D.index_category(observations)))
    per_site = {r.site_id: r for r in D.demand_regression_by_site(feats).collect()}
    for site, r in per_site.items():
        x, y = _design(feats.where((~F.col("holdout")) & (F.col("site_id") == site)))
        want = np.linalg.lstsq(x, y, rcond=None)[0]
        assert r.train_rows == len(y)
        assert np.allclose(x @ np.array([r.intercept, r.c_discount, r.c_totcust, r.c_dayval, r.c_indoor]),
                           x @ want, rtol=1e-6, atol=1e-6)


def test_chosen_model_minimises_the_ridge_objective(observations):
    feats, _ = _train(observations)
    rows = D.select_demand_model(feats).collect()
    pdf = feats.withColumn("validation", D.validation_flag()).toPandas()
    x, y = pdf[list(D.FEATURE_COLS)].to_numpy(), pdf["label"].to_numpy()
    hold = pdf["holdout"].to_numpy()
    check = pdf["validation"].to_numpy() & ~hold
    train = ~hold & ~check
    assert 0.1 < check.sum() / (~hold).sum() < 0.3
    errors = {}
    for r in rows:
        xc, yc = x[train] - x[train].mean(0), y[train] - y[train].mean()
        b = np.linalg.solve(xc.T @ xc / len(yc) + r.penalty * np.eye(4), xc.T @ yc / len(yc))
        miss = y - y[train].mean() - (x - x[train].mean(0)) @ b
        errors[r.penalty] = np.sqrt((miss[check] ** 2).mean())
        assert r.validation_rmse == pytest.approx(errors[r.penalty], rel=1e-6)
        assert (r.holdout_rmse is not None) == r.chosen
        if r.chosen:
            assert r.holdout_rmse == pytest.approx(np.sqrt((miss[hold] ** 2).mean()), rel=1e-6)
    assert [r.penalty for r in rows if r.chosen] == [min(errors, key=errors.get)]
    assert D.select_demand_model(feats.limit(0)).count() == 0
