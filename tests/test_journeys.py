"""Credit windows, shared runs of touches and repeat purchases on made-up journeys."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.operators import journeys, repeat_purchases
from spendlens.schemas import TOUCHPOINTS

START = dt.datetime(2025, 1, 1)


def touches(spark, rows):
    """Made-up touches: (id, customer, time, type, conversion time, value)."""
    names = ("touchpoint_id", "customer_id", "timestamp", "touchpoint_type", "conversion_timestamp", "conversion_value")
    filled = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.createDataFrame([[row.get(c) for c in TOUCHPOINTS.names] for row in filled], TOUCHPOINTS)


def at(days):
    return START + dt.timedelta(days=days)


def test_credit_of_conversions_at_the_edges(spark):
    rows = [("a", "x", at(0), "click", None, None), ("b", "x", at(0) - dt.timedelta(microseconds=1), "click", None, None),
            ("c", "x", at(30), "click", at(30), 100.0), ("d", "x", at(29.5), None, None, 7.0),
            ("e", "x", at(31), "click", None, None), ("f", "y", at(5), "click", at(2), 50.0),
            ("g", "y", at(9), "view", at(60), None), ("c", "x", at(30), "click", at(30), 100.0)]
    found = {(r["conversion_id"], r["touchpoint_id"]): r for r in journeys.conversion_credit(touches(spark, rows)).collect()}
    assert set(found) == {("c", "a"), ("c", "c"), ("c", "d"), ("f", "f"), ("g", "g")}
    assert [found["c", k]["days_to_conversion"] for k in "adc"] == [30, 0, 0]
    total = 2 + np.exp(-3)
    assert found["c", "a"]["credit"] == pytest.approx(100 * np.exp(-3) / total)
    # the touch after its own conversion, and the one long before it, stand alone
    assert (found["f", "f"]["days_to_conversion"], found["f", "f"]["credit"]) == (-3, 50.0)
    assert (found["g", "g"]["days_to_conversion"], found["g", "g"]["credit"]) == (51, 0.0)


def test_touches_are_not_moved_by_id_before_they_meet_conversions(spark, capsys):
    """Only conversions are; copies of touches are removed where touches meet them."""
    found = journeys.conversion_credit(touches(spark, [("a", "x", at(0), "click", at(0), 1.0)]))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(touchpoint_id") <= 4


def test_credit_of_one_huge_customer(spark):
    """Touches over years meet only the conversions near them."""
    rows = [(f"t{k}", "huge", at(k / 20), "click", at(k / 20) if k % 500 == 0 else None, 10.0) for k in range(20_000)]
    found = journeys.conversion_credit(touches(spark, rows)).groupBy("conversion_id").agg(
        F.sum("credit").alias("credit"), F.count(F.lit(1)).alias("n")).collect()
    assert len(found) == 40 and all(r["credit"] == pytest.approx(10) for r in found)
    assert max(r["n"] for r in found) == 601


def test_frequent_subpaths_equal_brute_force(spark):
    rng = random.Random(1)
    rows, paths, buyers = [], defaultdict(list), set()
    for customer in range(60):
        length = 3000 if customer == 0 else rng.randint(1, 7)
        for k in range(length):
            kind = rng.choice(["click", "view", None])
            bought = at(k) if rng.random() < 0.1 else None
            rows.append((f"{customer}-{k:05}", f"c{customer}", at(k // 3), kind, bought, 1.0))
            paths[customer].append(kind or "unknown")
            buyers |= {customer} if bought else set()
    held = defaultdict(set)
    for customer, path in paths.items():
        for length in range(2, 9):
            for k in range(len(path) - length + 1):
                held[tuple(path[k:k + length])].add(customer)
    wanted = {path: (len(who), len(who & buyers)) for path, who in held.items() if len(who) >= 6}
    found = journeys.frequent_subpaths(touches(spark, rows).repartition(5), 0.1).collect()
    assert {tuple(r["path"]): (r["customers"], r["converted"]) for r in found} == wanted
    overall = len(buyers) / 60
    assert all(r["lift"] == pytest.approx(r["converted"] / r["customers"] / overall) for r in found)
    assert journeys.frequent_subpaths(touches(spark, [])).collect() == []


def test_equal_journeys_are_compared_once(spark):
    rows = [(f"{customer}-{k}", f"c{customer}", at(k), kind, None, 1.0)
            for customer in range(40) for k, kind in enumerate(["view", "click", "view"])]
    rows += [(f"busy-{k}", "busy", at(k), "view", at(k) if k == 5 else None, 1.0) for k in range(9)]
    found = journeys.distinct_journeys(touches(spark, rows + rows[:7]), long_journey=8).collect()
    made = defaultdict(list)
    for row in sorted(found, key=lambda row: row["at"]):
        made[row["journey"], row["customers"], row["converted"]].append(row["kind"])
    assert {key[1:]: kinds for key, kinds in made.items()} == {
        (40, False): ["view", "click", "view"], (1, True): ["view"] * 9}
    assert len(found) == 12


def test_chances_follow_counts():
    # 40 customers bought again on day 2, 60 waited 4 days in vain
    waits = np.array([[0, 2, 1, 40], [0, 4, 0, 60]])
    chances = repeat_purchases.daily_chances(waits, 6)
    assert chances[0].tolist() == pytest.approx([0, 40 / 200, 40 / 200, 0, 0, 0, 0])
    # with a constant chance and no second class, what is expected grows by it each day
    assert repeat_purchases.expected_purchases(np.full((3, 9), 0.1), 20)[1, 4] == pytest.approx(2.0)


def test_forecast_of_repeat_purchases_beats_a_fixed_rate(spark):
    """Made-up customers: some buy about monthly, most hardly ever."""
    rng = np.random.default_rng(4)
    rows = []
    for customer in range(3000):
        pause = rng.choice([30.0, 900.0], p=[0.2, 0.8])
        day = rng.uniform(0, 150)
        while day < 210:
            rows.append((f"{customer}-{day:.6f}", f"c{customer}", at(day), "click", at(day), 5.0))
            day += rng.exponential(pause)
    purchases = repeat_purchases.purchases_of(touches(spark, rows))
    known = purchases.where(F.col("at") < F.lit(at(180)).cast("timestamp_ntz"))
    forecast = repeat_purchases.repeat_purchase_value(known, horizon=30).toPandas().set_index("customer_id")
    later = purchases.where(F.col("at") >= F.lit(at(180)).cast("timestamp_ntz")).groupBy("customer_id").count().toPandas()
    actual = later.set_index("customer_id")["count"].reindex(forecast.index).fillna(0)
    expected = forecast["expected_purchases"]
    assert 0.8 < expected.sum() / actual.sum() < 1.2
    assert ((expected - actual) ** 2).mean() < 0.9 * ((1.2 * 30 / 365 - actual) ** 2).mean()
    same = forecast.groupby(["purchases", "first_purchase", "last_purchase"])["expected_purchases"].nunique()
    assert same.max() == 1 and np.isfinite(expected).all() and expected.min() >= 0
