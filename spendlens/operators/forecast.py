"""Forecast tables and their summaries.

A forecast table has one row per (campaign_id, target, date) with a
``predicted`` value.  Every summary works per (campaign_id, target) group,
whose size is the forecast horizon (30 rows), so per-group windows and
exact percentiles stay small however many campaigns there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 30
TARGETS = ("sales", "roas")


def trend_baseline(daily: DataFrame, targets=TARGETS, horizon: int = HORIZON) -> DataFrame:
    """predicted = mean + i x (last - first) / n for steps i = 0..horizon-1.

    first and last are the target's values on the campaign's first and last
    rows in (date, platform) order; dates continue from its last date.
    """
    key = F.struct("date", "platform")
    aggs = [F.count(F.lit(1)).alias("_n"), F.max("date").alias("_last_date")]
    for t in targets:
        aggs += [F.avg(t).alias(f"_mean_{t}"), F.min_by(t, key).alias(f"_first_{t}"),
                 F.max_by(t, key).alias(f"_last_{t}")]
    per = daily.groupBy("campaign_id").agg(*aggs)
    stacked = per.select(
        "campaign_id", "_n", "_last_date",
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"_mean_{t}").alias("m"),
                                     F.col(f"_first_{t}").alias("f"),
                                     F.col(f"_last_{t}").alias("l")) for t in targets]))
        .alias("s"))
    steps = stacked.select("campaign_id", "_n", "_last_date", "s.*",
                           F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("step"))
    drift = (F.col("l") - F.col("f")) / F.col("_n").cast("double")
    return steps.select(
        "campaign_id", "target",
        F.date_add(F.col("_last_date"), F.col("step") + 1).alias("date"),
        F.col("step").cast("int").alias("step"),
        (F.col("m") + F.col("step").cast("double") * drift).alias("predicted"))


def forecast_backtest(daily: DataFrame, latest: dt.date, horizon: int = HORIZON) -> DataFrame:
    """Errors of the baseline forecast over the last ``horizon`` days per campaign and target.

    The forecast only sees rows up to the cutoff, ``horizon`` days before
    ``latest``.  ``wape`` is NULL if all actual values are 0.
    """
    cutoff = latest - dt.timedelta(days=horizon)
    forecast = trend_baseline(daily.where(F.col("date") <= F.lit(cutoff)), horizon=horizon)
    actual = (daily.where(F.col("date") > F.lit(cutoff)).groupBy("campaign_id", "date")
              .agg(*(F.avg(t).alias(t) for t in TARGETS))
              .unpivot(["campaign_id", "date"], list(TARGETS), "target", "actual"))
    miss, size = F.col("predicted") - F.col("actual"), F.sum(F.abs("actual"))
    return (forecast.join(actual, ["campaign_id", "target", "date"]).groupBy("campaign_id", "target")
            .agg(F.count(F.lit(1)).alias("days"), F.avg(F.abs(miss)).alias("mae"), F.avg(miss).alias("bias"),
                 F.when(size != 0, F.sum(F.abs(miss)) / F.when(size != 0, size)).alias("wape")))


def _ordered(forecast: DataFrame) -> DataFrame:
    g = Window.partitionBy("campaign_id", "target")
    return forecast.withColumns({
        "_i": F.row_number().over(g.orderBy("date")) - 1,
        "_j": F.row_number().over(g.orderBy(F.col("date").desc())) - 1,
        "_n": F.count(F.lit(1)).over(g),
    })


def declining_campaigns(forecast: DataFrame, min_rows: int = 5,
                        threshold: float = -0.01) -> DataFrame:
    """Least-squares slope of predicted on the step index; declining below -0.01."""
    per = _ordered(forecast).groupBy("campaign_id", "target").agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope(F.col("predicted"), F.col("_i").cast("double")).alias("slope"))
    return (per.where(F.col("_n") > min_rows)
            .select("campaign_id", "target", "slope", (F.col("slope") < threshold)
                    .alias("declining")))


def _edge_avg(k: int, last: bool) -> Column:
    pos = F.col("_j") if last else F.col("_i")
    return F.avg(F.when(pos < k, F.col("predicted")))


def forecast_summary(forecast: DataFrame, k: int = 5) -> DataFrame:
    return _ordered(forecast).groupBy("campaign_id", "target").agg(
        F.sum("predicted").alias("total"), F.avg("predicted").alias("mean"),
        (_edge_avg(k, True) - _edge_avg(k, False)).alias("trend"))


def forecast_risk(forecast: DataFrame) -> DataFrame:
    """Per group sd and exact 5%, 2.5% and 97.5% percentiles (30 values each)."""
    q = F.percentile("predicted", [0.05, 0.025, 0.975])
    per = forecast.groupBy("campaign_id", "target").agg(
        F.stddev_samp("predicted").alias("sd"), q.alias("_q"))
    return per.select("campaign_id", "target", "sd", F.col("_q")[0].alias("value_at_risk"),
                      F.col("_q")[1].alias("lower"), F.col("_q")[2].alias("upper"))


def forecast_trend(forecast: DataFrame, k: int = 15) -> DataFrame:
    per = _ordered(forecast).groupBy("campaign_id", "target").agg(
        _edge_avg(k, False).alias("early_mean"), _edge_avg(k, True).alias("late_mean"),
        F.max(F.when(F.col("_i") == 0, F.col("predicted"))).alias("_first"),
        F.max(F.when(F.col("_j") == 0, F.col("predicted"))).alias("_last"))
    early, late, first = F.col("early_mean"), F.col("late_mean"), F.col("_first")
    direction = (F.when(late > 1.05 * early, "improving").when(late < 0.95 * early, "declining")
                 .otherwise("stable"))
    growth = F.when(first > 0, (F.col("_last") - first) / F.when(first > 0, first))
    return per.select("campaign_id", "target", "early_mean", "late_mean",
                      direction.alias("direction"), growth.alias("growth"))


def weekend_effect(forecast: DataFrame) -> DataFrame:
    weekend = F.weekday("date") >= 5
    per = forecast.groupBy("target").agg(
        F.avg(F.when(weekend, F.col("predicted"))).alias("weekend_mean"),
        F.avg(F.when(~weekend, F.col("predicted"))).alias("weekday_mean"))
    we, wd = F.col("weekend_mean"), F.col("weekday_mean")
    seasonal = F.when(we.isNull() | wd.isNull() | (wd == 0), F.lit(False)).otherwise(
        F.abs(we - wd) / F.when(wd != 0, wd) > 0.1)
    return per.select("target", "weekend_mean", "weekday_mean", seasonal.alias("seasonal"))


def forecast_signals(forecast: DataFrame) -> DataFrame:
    per = _ordered(forecast).groupBy("campaign_id", "target").agg(
        F.stddev_samp("predicted").alias("_sd"), F.avg("predicted").alias("_mean"),
        F.max(F.when(F.col("_i") == 0, F.col("predicted"))).alias("_first"),
        F.max(F.when(F.col("_j") == 0, F.col("predicted"))).alias("_last"))
    cv = F.when(F.col("_mean") != 0, F.col("_sd") / F.when(F.col("_mean") != 0, F.col("_mean")))
    first, last = F.col("_first"), F.col("_last")
    return per.select(
        "campaign_id", "target",
        F.coalesce(cv > 0.3, F.lit(False)).alias("volatile"),
        F.coalesce(last < 0.9 * first, F.lit(False)).alias("declining"),
        F.coalesce(last > 1.1 * first, F.lit(False)).alias("growing"),
        F.coalesce(cv < 0.1, F.lit(False)).alias("stable"))
