"""Hand-derived values for the return measures, weights and allocations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import attribution as A
from spendlens.operators import budget as B
from spendlens.operators import campaigns as C
from spendlens.operators import finance as FN
from spendlens.operators import roi as R
from spendlens.schemas import TOUCHPOINTS


def approx(x, rel=1e-9):
    # Expected values are given to 6 decimal places.
    return pytest.approx(x, rel=rel, abs=6e-7)


def test_composite_roi_example(spark):
    df = spark.createDataFrame([(1000.0, 250.0, 50.0)], "r double, s double, v double")
    r, s = F.col("r"), F.col("s")
    cols = R.roi_columns(r, s, 0.12 * r, 0.08 * r, 0.4 * r, F.col("v"))
    row = df.select(*[c.alias(k) for k, c in cols.items()]).first()
    assert row["true_roas"] == approx(1.6)
    assert row["contribution_roas"] == approx(0.6)
    assert row["clv_roas"] == approx(0.334901)
    assert row["wc_adjusted_roas"] == approx(3.957466)
    assert row["tax_adjusted_roas"] == approx(3.25)
    assert row["composite_roi_score"] == approx(1.615600)
    assert row["composite_roi_score"] / 1.1 == approx(1.468727)


def test_basic_roas_zero_spend(spark):
    df = spark.createDataFrame([(1000.0, 250.0), (1000.0, 0.0)], "r double, s double")
    got = [r[0] for r in df.select(R.d0(F.col("r"), F.col("s"))).collect()]
    assert got == [4.0, 0.0]


def test_clv_and_working_capital_examples(spark):
    df = spark.createDataFrame([(100.0, 25.0, 1000.0, 200.0)], "v double, s double, r double, s2 double")
    row = df.select(R.clv_value(F.col("v")).alias("clv"),
                    (R.working_capital_cost(F.col("r"), F.col("s2")) / 0.15).alias("nwc"),
                    R.d0(F.col("r") - R.working_capital_cost(F.col("r"), F.col("s2")),
                         F.col("s2")).alias("wc_roas")).first()
    assert row["clv"] == approx(167.450574)
    assert row["clv"] / 25.0 == approx(6.698023)
    assert row["nwc"] == approx(73.150685)
    assert row["wc_roas"] == approx(4.945137)


def test_lift_margin_and_discount_factor():
    assert R.lift_margin(0.95) == approx(0.087652)
    assert (1 + 0.12 / 365) ** -30 == approx(0.990187)


def _journey(spark, rows):
    schema = TOUCHPOINTS
    return spark.createDataFrame(rows, schema)


def _ts(days_before: float, conv: dt.datetime) -> dt.datetime:
    return conv - dt.timedelta(days=days_before)


def test_decay_and_ensemble_journey_basis(spark):
    # Made-up journey: impression, view and click 4, 2 and 0 days before a conversion.
    conv = dt.datetime(2025, 7, 1, 12, 0)
    ing = dt.datetime(2025, 7, 2)
    rows = [
        ("c1", "t1", "amazon", "impression", _ts(4, conv), "k", None, None, 0.0, None, ing),
        ("c1", "t2", "amazon", "view", _ts(2, conv), "k", None, None, 0.0, None, ing),
        ("c1", "t3", "amazon", "click", conv, "k", None, conv, 100.0, None, ing),
    ]
    out = A.ensemble_attribution(_journey(spark, rows), basis="journey").orderBy("touchpoint_id")
    got = out.select("normalized_weight", "ensemble_weight_normalized",
                     "attributed_revenue").collect()
    assert [r[0] for r in got] == [approx(0.269307), approx(0.328933), approx(0.401760)]
    assert [r[1] for r in got] == [approx(0.300792), approx(0.298680), approx(0.400528)]
    assert sum(r[2] for r in got) == approx(100.0)


def test_position_weights(spark):
    # Made-up journeys of 1, 2 and 4 touches.
    base = dt.datetime(2025, 7, 1)
    ing = dt.datetime(2025, 7, 3)
    rows = []
    for cust, n in (("a", 1), ("b", 2), ("c", 4)):
        for i in range(n):
            rows.append((cust, f"{cust}{i}", "walmart", "view", base + dt.timedelta(hours=i),
                         None, None, None, None, None, ing))
    out = A.ensemble_attribution(_journey(spark, rows)).orderBy("touchpoint_id")
    got = {}
    for r in A.attribution_weights(A.valued_touchpoints(_journey(spark, rows))) \
            .select("customer_id", "touchpoint_id", "position_weight").collect():
        got.setdefault(r[0], []).append((r[1], r[2]))
    assert [w for _, w in sorted(got["a"])] == [approx(1.0)]
    assert [w for _, w in sorted(got["b"])] == [approx(0.4), approx(0.4)]
    assert [w for _, w in sorted(got["c"])] == [approx(0.4), approx(0.1), approx(0.1),
                                                 approx(0.4)]
    sums = out.groupBy("customer_id").agg(F.sum("ensemble_weight_normalized")).collect()
    assert all(s[1] == approx(1.0) for s in sums)


def test_tied_timestamps_and_touch_after_conversion(spark):
    # Made-up journey: two touches share a timestamp; one touch follows the conversion.
    t = dt.datetime(2025, 8, 1, 9)
    ing = dt.datetime(2025, 8, 9)
    rows = [
        ("z", "b", "Amazon", "Click", t, None, None, None, None, None, ing),
        ("z", "a", "amazon", None, t, None, None, t, 40.0, None, ing),
        ("z", "c", "other", "email", t + dt.timedelta(days=3, hours=1), None, None, None, 0.0,
         None, ing),
        ("z", "c", "other", "email", t + dt.timedelta(days=3, hours=1), None, None, None, 0.0,
         None, ing),
    ]
    out = A.ensemble_attribution(_journey(spark, rows), basis="journey")
    got = {r["touchpoint_id"]: r for r in out.collect()}
    assert len(got) == 3
    # 3 days 1 hour after the conversion: abs(floor(-3.04)) = 4 days.
    assert got["c"]["days_to_conversion"] == 4
    assert sum(r["attributed_revenue"] for r in got.values()) == approx(40.0)
    # Unknown or NULL touch types take the 0.25 weight; "Click" is not "click".
    assert got["a"]["markov_weight"] == 0.25 and got["b"]["markov_weight"] == 0.25


def test_rolling_metrics_three_rows(spark):
    rows = [("CAMP-001", "amazon", dt.date(2023, 1, 1), 1000, 50, 100.0, 400.0, 4),
            ("CAMP-002", "walmart", dt.date(2023, 1, 1), 2000, 100, 200.0, 600.0, 6),
            ("CAMP-001", "amazon", dt.date(2023, 1, 2), 1500, 75, 150.0, 500.0, 5)]
    lines = spark.createDataFrame(rows, "campaign_id string, platform string, date date, "
                                        "impressions long, clicks long, spend double, "
                                        "sales double, orders long")
    out = C.rolling_metrics(C.daily_rollup(lines)).orderBy("campaign_id", "date").collect()
    assert [r["spend_rolling_7d"] for r in out] == [100.0, 250.0, 200.0]
    assert [r["roas_rolling_7d"] for r in out] == [approx(4.0), approx(3.6), approx(3.0)]
    assert out[0]["roas"] == approx(4.0) and out[0]["ctr"] == approx(0.05)


def test_bandit_value_example(spark):
    # Made-up reward events: one replayed event and one NULL reward.
    rewards = spark.createDataFrame(
        [(1, "camp-a", 2.0), (2, "camp-a", 3.0), (2, "camp-a", 3.0), (3, "camp-a", None)],
        "event_id long, campaign_id string, reward double")
    state = B.reward_state(rewards)
    ports = spark.createDataFrame([("camp-a", 7)], "campaign_id string, portfolio_id long")
    bounds = spark.createDataFrame([], "campaign_id string, min_budget double, max_budget double")
    row = B.bandit_allocation(state, ports, bounds).first()
    assert row["rewards"] == 2 and row["value"] == approx(2.0)
    assert row["allocation"] == approx(10000.0)


def test_product_map_without_products(spark):
    camps = spark.createDataFrame([("CAMP-00-00001",), ("CAMP-123456789",)], "campaign_id string")
    prods = spark.createDataFrame([], "asin string")
    got = {r[0]: r[1] for r in FN.campaign_product_map(camps, prods).collect()}
    assert got == {"CAMP-00-00001": "B00-00001", "CAMP-123456789": "B12345678"}


def test_derive_missing_keeps_present_columns(spark):
    df = spark.createDataFrame([("c", 10.0, 7.0), ("d", 0.0, None)],
                               "campaign_id string, spend double, sales double")
    out = {r["campaign_id"]: r for r in C.derive_missing(df).collect()}
    assert out["c"]["sales"] == 7.0 and out["c"]["clicks"] == 5.0
    assert out["c"]["impressions"] == 100.0 and out["c"]["orders"] == 0.5
    assert out["d"]["roas"] is None or out["d"]["roas"] == 0.0
