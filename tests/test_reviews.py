"""Hand-worked values and laws of the review tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.operators import reviews
from spendlens.plans import reviews as jobs
from spendlens.sources.tables import clean, read_table


def test_return_breakdown_example(spark):
    lines = spark.createDataFrame([("c", 1000.0, 250.0, 20), ("none", 0.0, 10.0, 0)],
                                  "campaign_id string, sales double, spend double, orders long")
    found = {r["campaign_id"]: r for r in reviews.return_breakdown(lines).collect()}
    assert found["c"]["payback_period_months"] == pytest.approx(42.857143)
    assert found["c"]["net_working_capital"] == pytest.approx(70.890411)
    assert found["c"]["after_tax_profit"] == pytest.approx(562.5)
    assert found["none"]["payback_period_months"] is None and found["none"]["tax_liability"] == 0


def test_alerts(spark):
    """Made-up campaigns: one stops selling, one returns less, one overspends, one is steady."""
    last, rows = dt.date(2025, 9, 30), []
    for k in range(16):
        day, now = last - dt.timedelta(days=k), k < 8
        rows += [("stopped", day, 0.0 if now else 10.0, 0.0 if now else 5.0), ("weak", day, 90.0, 30.0 if now else 20.0),
                 ("over", day, 50.0, 10.0), ("steady", day, 50.0, 10.0)]
    daily = spark.createDataFrame(rows, "campaign_id string, date date, sales double, spend double")
    bounds = spark.createDataFrame([("over", 70.0), ("steady", 75.0), ("weak", None)],
                                   "campaign_id string, max_budget double")
    found = {(r["campaign_id"], r["alert"]): round(r["change"], 6)
             for r in reviews.performance_alerts(daily, bounds).collect()}
    assert found == {("stopped", "performance_decline"): -1.0, ("weak", "roas_decline"): -0.333333,
                     ("over", "budget_overrun"): round(80 / 70 - 1, 6)}


def test_recommendations_by_category(spark):
    rows = spark.createDataFrame([("b", "High", "budget"), ("a", "Low", "budget"), ("c", "Medium", None)],
                                 "rule string, priority string, category string")
    found = sorted(tuple(r) for r in reviews.recommendations_by_category(rows).collect())
    assert found == [("Other", 1, 0, 1, 0, ["c"]), ("budget", 2, 1, 0, 1, ["a", "b"])]


def test_attribution_by_campaign_day_keeps_both_totals(spark, small_dir):
    found = jobs.attribution_by_campaign_day(spark, small_dir).toPandas()
    assert not found.duplicated(["campaign_id", "date"]).any()
    reported = clean(read_table(spark, small_dir, "campaign_reports")).agg(F.sum("sales")).first()[0]
    credited = jobs.journey_attribution(spark, small_dir).agg(F.sum("attributed_revenue")).first()[0]
    assert found["reported_sales"].sum() == pytest.approx(reported)
    assert found["attributed_revenue"].sum() == pytest.approx(credited)
