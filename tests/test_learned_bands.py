"""Intervals hold what they promise: lifts of experiments and forecasts, on made-up results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import experiments, seasonal
from spendlens.operators.campaigns import daily_rollup
from spendlens.operators.forecast import trend_baseline
from spendlens.schemas import CAMPAIGN_REPORTS, EXPERIMENTS

START = dt.date(2025, 1, 1)


def made_up_experiments(count, days, lift, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(count):
        for arm, effect in (("treatment", 1 + lift), ("control", 1.0)):
            for day in range(days):
                spend = float(rng.uniform(80, 120))
                rows.append((f"e{k}", "c", arm, START + dt.timedelta(day), spend * effect * float(rng.gamma(9, 2 / 9)), spend))
    return rows


def test_intervals_hold_the_planted_lift(spark):
    rows = made_up_experiments(400, 60, 0.25)
    found = experiments.experiment_lift(spark.createDataFrame(rows, EXPERIMENTS), draws=2000).collect()
    held = np.mean([r["lower"] <= 0.25 <= r["upper"] for r in found])
    assert 0.92 <= held <= 0.98
    assert all(r["significant"] == (r["lower"] > 0 or r["upper"] < 0) for r in found)


def test_intervals_depend_on_their_own_rows_only(spark, monkeypatch):
    rows = made_up_experiments(3, 20, 0.1)
    whole = experiments.experiment_lift(spark.createDataFrame(rows + rows[:9], EXPERIMENTS).repartition(7))
    one = experiments.experiment_lift(spark.createDataFrame(rows[:40][::-1], EXPERIMENTS).coalesce(1)).collect()
    assert [r for r in whole.collect() if r["experiment_id"] == "e0"] == one
    # many slices give nearly the interval of one
    monkeypatch.setattr(experiments, "SLICE", 8)
    sliced = experiments.experiment_lift(spark.createDataFrame(made_up_experiments(1, 300, 0.1), EXPERIMENTS)).first()
    monkeypatch.undo()
    plain = experiments.experiment_lift(spark.createDataFrame(made_up_experiments(1, 300, 0.1), EXPERIMENTS)).first()
    assert [sliced[c] for c in ("lower", "upper")] == pytest.approx([plain[c] for c in ("lower", "upper")], abs=0.01)


def test_experiments_without_a_lift(spark):
    rows = [("only", "c", "treatment", START, 5.0, 1.0), ("none", "c", "holdout", START, 5.0, 1.0),
            ("free", "c", "treatment", START, 5.0, None), ("free", "c", "control", START, 5.0, 1.0)]
    found = {r["experiment_id"]: tuple(r)[1:] for r in experiments.experiment_lift(
        spark.createDataFrame(rows, EXPERIMENTS)).collect()}
    assert found == {"only": (1, 0, *[None] * 4), "none": (0, 0, *[None] * 4), "free": (1, 1, *[None] * 4)}
    assert experiments.experiment_lift(spark.createDataFrame([], EXPERIMENTS)).collect() == []


def made_up_lines(spark, campaigns, days, cycle=0.5, noise=0.2, seed=2):
    """Lines whose sales follow a trend and a weekly cycle."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(campaigns):
        level, trend = rng.uniform(50, 500), rng.uniform(-0.1, 0.3)
        for day in range(days):
            sales = (level + trend * day) * (1 + cycle * (day % 7 == 3)) * (1 + noise * rng.normal())
            rows.append({"campaign_id": f"c{k}", "platform": "amazon", "date": START + dt.timedelta(day),
                         "spend": 50.0, "sales": max(float(sales), 0.0), "ad_group_id": 1})
    return spark.createDataFrame([[r.get(c) for c in CAMPAIGN_REPORTS.names] for r in rows], CAMPAIGN_REPORTS)


@pytest.mark.parametrize("days", [180, 13, 1])
def test_fit_equals_least_squares(spark, days):
    lines = made_up_lines(spark, 1, days)
    found = seasonal.seasonal_forecast(lines).where("target = 'sales'").orderBy("date").toPandas()
    sales = np.array([r["sales"] for r in lines.orderBy("date").collect()])
    t = np.arange(days + 30)
    columns = [t == t] if days < 14 else [t % 7 == k for k in range(7)]
    x = np.column_stack([*columns, t]).astype(float)
    fit = np.linalg.lstsq(x[:days], sales, rcond=None)[0] if days > 1 else np.array([sales[0], 0.0])
    assert found["predicted"].to_numpy() == pytest.approx(np.maximum(x[days:] @ fit, 0))
    assert found["lower"].isna().all() == found["upper"].isna().all() == (days < 90)
    assert found["date"].tolist() == [START + dt.timedelta(days + k) for k in range(30)]


def test_bands_hold_held_out_days_and_beat_the_baseline(spark):
    lines = made_up_lines(spark, 60, 200).cache()
    end = START + dt.timedelta(170)
    known, later = lines.where(F.col("date") < F.lit(end)), lines.where(F.col("date") >= F.lit(end))
    forecast = seasonal.seasonal_forecast(known).where("target = 'sales'")
    rows = later.select("campaign_id", "date", "sales").join(forecast, ["campaign_id", "date"]).toPandas()
    assert len(rows) == 60 * 30
    assert 0.92 <= ((rows["lower"] <= rows["sales"]) & (rows["sales"] <= rows["upper"])).mean() <= 0.98
    baseline = trend_baseline(daily_rollup(known)).where("target = 'sales'")
    plain = later.select("campaign_id", "date", "sales").join(baseline, ["campaign_id", "date"]).toPandas()
    value = [c for c in ("predicted", "prediction", "value") if c in plain][0]
    assert (rows["predicted"] - rows["sales"]).abs().mean() < 0.9 * (plain[value] - plain["sales"]).abs().mean()


def test_no_lines(spark):
    assert seasonal.seasonal_forecast(spark.createDataFrame([], CAMPAIGN_REPORTS)).collect() == []
