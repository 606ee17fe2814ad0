"""Channel attribution and the forecast backtest on journeys small enough to work out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from spendlens.operators import channels, forecast

JOURNEY = ("customer_id string, touchpoint_id string, platform string, touchpoint_type string, "
           "timestamp timestamp_ntz, conversion_timestamp timestamp_ntz, conversion_value double")
NOON = dt.datetime(2025, 7, 1, 12)


def journeys(spark, paths):
    """Touchpoints of ``(touch types, value or None if nothing converts)``, one customer each."""
    rows = []
    for c, (path, value) in enumerate(paths):
        for k, kind in enumerate(path):
            last = k == len(path) - 1 and value is not None
            rows.append((f"c{c}", f"{c}-{k:04}", "amazon", kind, NOON + dt.timedelta(minutes=k),
                         NOON if last else None, value if last else 0.0))
    return spark.createDataFrame(rows, JOURNEY)


def markov(tp):
    found = channels.markov_attribution(tp, channels.channel_transitions(tp)).collect()
    return {r["touchpoint_type"]: r for r in found}


def test_markov_example(spark):
    found = markov(journeys(spark, [("AB", 90.0), ("B", None)]))
    assert found["A"]["removal_effect"] == pytest.approx(0.5)
    assert found["B"]["removal_effect"] == pytest.approx(1.0)
    assert found["A"]["attributed_revenue"] == pytest.approx(30.0)
    assert (found["A"]["touches"], found["B"]["touches"]) == (1, 2)


def test_markov_without_conversions_and_without_rows(spark):
    found = markov(journeys(spark, [("AB", None)]))
    assert {r["removal_effect"] for r in found.values()} == {0.0}
    assert {r["attributed_revenue"] for r in found.values()} == {0.0}
    assert markov(journeys(spark, [("A", None)]).limit(0)) == {}


def test_markov_matches_removing_each_channel(spark):
    rng = np.random.default_rng(4)
    paths = [([[None, *"ABC"][k] for k in rng.integers(0, 4, rng.integers(1, 9))],
              float(rng.integers(1, 99)) if rng.random() < 0.6 else None) for _ in range(40)]
    paths.append((["A", None] * 300, 50.0))  # one journey that holds most rows and spans many slices
    moves: dict = {}
    for path, value in paths:
        states = ["start", *path, "converted" if value is not None else "lost"]
        for a, b in itertools.pairwise(states):
            moves.setdefault(a, []).append(b)

    def converts(without):
        chance = dict.fromkeys(moves, 0.0) | {"converted": 1.0, "lost": 0.0}
        for _ in range(20_000):
            for state, after in moves.items():
                chance[state] = sum(chance[b] for b in after if b not in without) / len(after)
        return chance["start"]

    found = markov(journeys(spark, paths))
    every = converts(())
    for channel in (None, *"ABC"):
        assert found[channel]["removal_effect"] == pytest.approx(1 - converts((channel,)) / every, abs=1e-8)
        assert found[channel]["touches"] == sum(list(path).count(channel) for path, _ in paths)
    assert sum(r["attributed_revenue"] for r in found.values()) == pytest.approx(
        sum(value or 0 for _, value in paths))


def test_shapley_example_and_all_orders(spark):
    paths = [("ABA", 90.0), ("A", 10.0), ("CAB", 30.0), ("C", None)]
    found = {r["touchpoint_type"]: r for r in channels.shapley_attribution(journeys(spark, paths)).collect()}

    def worth(members):
        return sum(value or 0 for path, value in paths if set(path) <= set(members))

    orders = list(itertools.permutations("ABC"))
    for c in "ABC":
        gains = [worth(o[:o.index(c) + 1]) - worth(o[:o.index(c)]) for o in orders]
        assert found[c]["attributed_revenue"] == pytest.approx(sum(gains) / len(orders))
    assert [found[c]["customers"] for c in "ABC"] == [3, 2, 2]


def test_backtest_only_sees_rows_before_the_cutoff(spark):
    day = dt.date(2025, 6, 1)
    rows = [("c", "amazon", day + dt.timedelta(days=k), 10.0, 2.0) for k in range(3)]
    late = [("c", "amazon", day + dt.timedelta(days=32), 14.0, 0.0),
            ("c", "walmart", day + dt.timedelta(days=32), 10.0, 0.0)]
    daily = spark.createDataFrame(rows + late, "campaign_id string, platform string, date date, sales double, roas double")
    found = {r["target"]: r for r in forecast.forecast_backtest(daily, day + dt.timedelta(days=32)).collect()}
    assert (found["sales"]["days"], found["sales"]["mae"], found["sales"]["bias"]) == (1, 2.0, -2.0)
    assert found["sales"]["wape"] == pytest.approx(2 / 12)
    assert (found["roas"]["mae"], found["roas"]["wape"]) == (2.0, None)
