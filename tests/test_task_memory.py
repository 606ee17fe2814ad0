"""Tasks never hold the draws of many experiments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.operators.experiments import experiment_lift
from spendlens.sources import quality

DAY = dt.date(2025, 1, 1)


def test_draws_are_never_arrays(spark, capsys):
    """Made-up results: the treatment earns 3 for each unit spent, the control 2."""
    rows = [(f"e{k % 3}", arm, f"c{k}", DAY, revenue, 1.0) for k in range(30) for arm, revenue in (("treatment", 3.0), ("control", 2.0))]
    found = experiment_lift(spark.createDataFrame(
        rows, "experiment_id string, arm string, campaign_id string, date date, revenue double, spend double"), draws=50)
    assert {(r["lift"], r["lower"], r["upper"]) for r in found.collect()} == {(0.5, 0.5, 0.5)}
    capsys.readouterr()
    found.explain()
    assert "explode" not in capsys.readouterr().out


def test_more_rows_are_counted_in_more_tasks(spark, monkeypatch):
    """Made-up rows: every one stands twice."""
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    for n in (50, 1000):
        rows = spark.range(n).select((F.col("id") % (n // 2)).alias("a"), F.when(F.col("id") < 0, "x").alias("b"))
        assert quality.distinct_rows(rows).rdd.getNumPartitions() == max(1, n // 100)
        found = quality.quality_row("made_up", rows).first()
        assert (found["rows"], found["duplicate_rows"], found["null_rate"]) == (n, n // 2, 0.5)
        assert found["issues"] == ["high_nulls:b", "duplicates"]
