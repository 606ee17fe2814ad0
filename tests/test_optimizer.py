"""Allocations meet the optimality conditions, for one solve and spread over many."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from spendlens.operators import allocation


def covariance(series: np.ndarray) -> np.ndarray:
    """The covariance matrix that a portfolio's daily returns (dates x campaigns) stand for."""
    t, n = series.shape
    if n == 1:
        return np.full((1, 1), 0.01)
    cov = np.cov(series, rowvar=False, ddof=1) if t > 1 else np.full((n, n), 0.01)
    constant = np.any(series.min(axis=0) == series.max(axis=0))
    return cov + 0.01 * np.eye(n) if t <= n or constant else cov


def possible_gain(mu, cov, lo, hi, lam, w):
    """What moving money between two campaigns could still gain, relative to the marginal values."""
    g = mu - 2 * lam * cov @ w
    takes, gives = w < hi - 1e-12, w > lo + 1e-12
    if not takes.any() or not gives.any():
        return 0.0
    return (g[takes].max() - g[gives].min()) / max(1.0, np.abs(g).max())


def random_portfolio(seed: int, n: int | None = None):
    # Made-up daily returns with an outlier campaign, as badly conditioned as real ROAS.
    rng = np.random.default_rng(seed)
    n = n or int(rng.integers(2, 80))
    series = rng.lognormal(1, 1, size=(int(rng.integers(1, 62)), n))
    series[:, 0] *= 100
    if n > 3:
        series[:, 1] = 3.0  # a constant campaign forces the ridge
    lo = np.where(rng.random(n) < 0.3, 0.2 / n, 0.0)
    hi = np.where(rng.random(n) < 0.5, np.maximum(lo, 2.0 / n), 1.0)
    return series, series.mean(axis=0) * 1.1, lo, hi


def solved(spark, portfolios, risk_aversions):
    rows = pd.DataFrame([
        (pid, f"c{k:04}", float(mu[k]), float(lo[k]), float(hi[k]), series[:, k].tolist())
        for pid, (series, mu, lo, hi) in enumerate(portfolios) for k in range(len(mu))],
        columns=["portfolio_id", "campaign_id", "mu", "lo", "hi", "series"])
    df = spark.createDataFrame(rows)
    found = allocation.optimal_shares(df.drop("series"), df.select("portfolio_id", "campaign_id", "series"),
                                      risk_aversions).toPandas()
    return {key: group.sort_values("campaign_id") for key, group in found.groupby(["portfolio_id", "risk_aversion"])}


@pytest.mark.parametrize("picked", [allocation.PICKED, 40])
def test_portfolios_are_optimal_however_many_campaigns_are_solved_at_once(spark, monkeypatch, picked):
    monkeypatch.setattr(allocation, "PICKED", picked)
    portfolios = [*(random_portfolio(seed) for seed in range(5)), random_portfolio(5, n=400), random_portfolio(6, n=1)]
    portfolios[-1] = (*portfolios[-1][:2], np.zeros(1), np.ones(1))
    found = solved(spark, portfolios, (0.1, 0.9))
    assert len(found) == 2 * len(portfolios)
    for (pid, lam), group in found.items():
        series, mu, lo, hi = portfolios[pid]
        w, cov = group["share"].to_numpy(), covariance(series)
        assert w.sum() == pytest.approx(1, abs=1e-9) and set(group["status"]) == {"optimal"}
        assert np.all(w >= lo - 1e-12) and np.all(w <= hi + 1e-12)
        assert possible_gain(mu, cov, lo, hi, lam, w) < 1e-9
        assert group["expected_return"].iloc[0] == pytest.approx(mu @ w)
        assert group["expected_risk"].iloc[0] == pytest.approx(np.sqrt(w @ cov @ w))


def test_bounds_that_no_shares_meet_give_equal_shares(spark):
    series, mu = np.array([[1.0, 2.0], [2.0, 1.0], [3.0, 5.0]]), np.array([1.0, 2.0])
    bounds = [([0.7, 0.7], [1, 1]), ([0, 0], [0.4, 0.4]), ([0.3, 0], [0.2, 1])]
    for group in solved(spark, [(series, mu, np.array(lo), np.array(hi)) for lo, hi in bounds], (0.5,)).values():
        assert set(group["status"]) == {"infeasible"} and group["share"].tolist() == [0.5, 0.5]
