"""Streams keep groups current at a cost that does not grow with the history."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from spendlens.operators.budget import reward_state
from spendlens.schemas import API_EXPORTS, REWARD_EVENTS, TOUCHPOINTS
from spendlens.sources import arrivals
from spendlens.streaming.groups import arriving, write_groups
from spendlens.streaming.retargeting import open_clicks, run_retargeting_stream

START = dt.datetime(2025, 1, 1)


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("history", [50, 5000])
def test_a_batch_costs_what_it_changes(spark, tmp_path, history):
    """Made-up rewards: the last batch holds 3 new events of 2 campaigns and a replayed one."""
    def event(k):
        return (k, f"c{k % 50}", 1.0, START, START)

    source, state, sink = (str(tmp_path / name) for name in ("source", "state", "sink"))
    land(spark, [event(k) for k in range(history)], REWARD_EVENTS, source)
    write_groups(reward_state(arriving(spark, source, REWARD_EVENTS, 1)), state, sink)
    land(spark, [event(k) for k in (history, history + 1, history + 50, 7)], REWARD_EVENTS, source)
    query = write_groups(reward_state(arriving(spark, source, REWARD_EVENTS, 1)), state, sink)
    last = [p for p in query.recentProgress if p.numInputRows]
    assert [p.numInputRows for p in last] == [4]
    assert sorted(o.numRowsUpdated for o in last[0].stateOperators) == [2, 3]
    written = spark.read.parquet(f"{sink}/groups").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in written} == {0: 50, 1: 2}


def test_retargeting_list_in_any_order(spark, tmp_path):
    """Made-up touches of a few customers land shuffled, some of them twice."""
    rng = random.Random(3)
    rows = []
    for k in range(400):
        when = START + dt.timedelta(hours=rng.randint(0, 300))
        bought = when + dt.timedelta(hours=rng.randint(0, 20)) if rng.random() < 0.1 else None
        rows.append({"customer_id": f"c{rng.randint(0, 25)}", "touchpoint_id": f"t{k}", "timestamp": when,
                     "touchpoint_type": rng.choice(["click", "click", "Click", "view", None]), "conversion_timestamp": bought,
                     "platform": rng.choice(["amazon", None]), "campaign_id": rng.choice(["x", "y", None])})
    wanted = {}
    for customer in {r["customer_id"] for r in rows}:
        own = [r for r in rows if r["customer_id"] == customer]
        last = max((r["conversion_timestamp"] for r in own if r["conversion_timestamp"]), default=dt.datetime.min)
        clicks = [r for r in own if r["touchpoint_type"] == "click" and r["timestamp"] > last]
        if clicks:
            top = max(clicks, key=lambda r: (r["timestamp"], r["touchpoint_id"]))
            wanted[customer] = (len(clicks), top["timestamp"], top["platform"], top["campaign_id"])
    order = rows + rng.sample(rows, 60)
    rng.shuffle(order)
    source, state, sink = (str(tmp_path / name) for name in ("source", "state", "sink"))
    for part in (order[:150], order[150:220], order[220:]):
        land(spark, [[r.get(c) for c in TOUCHPOINTS.names] for r in part], TOUCHPOINTS, source)
        found = run_retargeting_stream(spark, source, state, sink)
    assert {r["customer_id"]: tuple(r)[1:] for r in found.collect()} == wanted


def test_open_clicks_call_no_python_for_each_customer(spark, capsys):
    """Made-up touches: one customer buys between two clicks, one has only bought, one only clicked."""
    def touch(customer, k, kind, hour, bought=None):
        at = START + dt.timedelta(hours=hour)
        sale = None if bought is None else START + dt.timedelta(hours=bought)
        return {"customer_id": customer, "touchpoint_id": f"t{k}", "touchpoint_type": kind, "timestamp": at,
                "conversion_timestamp": sale, "platform": "amazon", "campaign_id": f"x{k}"}

    rows = [touch("a", 1, "click", 1, 2), touch("a", 2, "click", 3), touch("b", 3, "view", 1, 1), touch("c", 4, "click", 5),
            touch("c", 5, "click", 5)]
    found = open_clicks(spark.createDataFrame([[r.get(c) for c in TOUCHPOINTS.names] for r in rows], TOUCHPOINTS))
    assert {r["customer_id"]: (r["open_clicks"], r["campaign_id"]) for r in found.collect()} == {
        "a": (1, "x2"), "b": (0, None), "c": (2, "x5")}
    found.explain()
    assert not {"Pandas", "Python", "Arrow"} & set(re.findall("Pandas|Python|Arrow", capsys.readouterr().out))


def test_profiles_of_new_arrivals_only(spark, tmp_path):
    """Made-up exports of three months; the last month arrives after the first profile."""
    def export(k):
        return (k, None if k % 4 == 0 else f"p{k % 300}", "campaigns", START + dt.timedelta(minutes=20 * k), "{}")

    rows = spark.createDataFrame([export(k) for k in range(6000)], API_EXPORTS)
    early = rows.where(F.col("fetched_at") < F.lit(dt.datetime(2025, 3, 1)).cast("timestamp_ntz"))
    path, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    arrivals.update_profiles(spark, {"exports": (early, "fetched_at")}, path)
    before = {tuple(r) for r in arrivals.arrival_quality(arrivals.stored_profiles(spark, path)).where(
        "arrival_month IS NOT NULL").collect()}
    arrivals.update_profiles(spark, {"exports": (rows, "fetched_at")}, path)
    arrivals.update_profiles(spark, {"exports": (rows, "fetched_at")}, path)  # nothing new
    assert arrivals.stored_profiles(spark, path).where("column_name = 'payload'").count() == 3
    found = {(r["arrival_month"], r["column_name"]): r for r in arrivals.arrival_quality(
        arrivals.stored_profiles(spark, path)).collect()}
    assert before <= {tuple(r) for r in found.values()}
    arrivals.update_profiles(spark, {"exports": (rows, "fetched_at")}, whole)
    assert arrivals.arrival_quality(arrivals.stored_profiles(spark, whole)).count() == len(found) == 4 * 5
    ids, names, text = (found[None, c] for c in ("export_id", "platform", "payload"))
    assert ids["rows"] == 6000 and ids["distinct_values"] == pytest.approx(6000, rel=0.05)
    assert ids["median"] == pytest.approx(3000, abs=120) and names["null_rate"] == 0.25
    assert names["distinct_values"] == 225 and names["median"] is None and text["distinct_values"] == 1
