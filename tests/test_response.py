"""The fitted response of sales to spend finds what made-up sales were made from."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from spendlens.operators.response import spend_response
from spendlens.schemas import CAMPAIGN_REPORTS

START = dt.date(2025, 1, 1)


def lines(spark, days):
    """Report lines of (campaign, day, spend, sales)."""
    rows = [{"campaign_id": c, "date": START + dt.timedelta(day), "spend": spend, "sales": sales}
            for c, day, spend, sales in days]
    return spark.createDataFrame([[r.get(c) for c in CAMPAIGN_REPORTS.names] for r in rows], CAMPAIGN_REPORTS)


def test_planted_response_is_found(spark):
    rng = np.random.default_rng(1)
    rows, before, pressures = [], 0.0, []
    for day in range(60):
        # a day without a line has no spend and no sales; a credit counts as no spend
        spend = float(rng.uniform(0, 100))
        before = spend + 0.6 * before
        pressures.append(before)
        rows.append(("known", day, spend, 20 + 7 * float(np.log1p(before))))
    rows += [("short", day, float(day), float(day)) for day in range(13)]
    rows += [("flat", day, 5.0, float(day)) for day in range(20)]
    rows += [("gaps", 0, 5.0, 9.0), ("gaps", 15, -3.0, 0.0), ("gaps", 15, 1.0, None), ("gaps", 19, 8.0, 12.0)]
    found = {r["campaign_id"]: r for r in spend_response(lines(spark, rows)).collect()}
    known = found["known"]
    assert (known["days"], known["carry_over"]) == (60, 0.6)
    assert [known[c] for c in ("base", "slope", "r2")] == pytest.approx([20, 7, 1])
    assert known["marginal_roas"] == pytest.approx(7 / (1 + np.mean(pressures)) / 0.4)
    assert tuple(found["short"])[1:] == (13, *[None] * 5) and tuple(found["flat"])[1:] == (20, *[None] * 5)
    assert found["gaps"]["days"] == 20 and found["gaps"]["carry_over"] == 0.0
    assert spend_response(lines(spark, [])).collect() == []
