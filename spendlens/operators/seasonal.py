"""Forecasts with a trend and a weekly cycle, and bands measured by backtests.

The least-squares fit of a trend and an effect for each weekday follows from
sums per weekday: differences from a weekday's own mean give the slope, and the
means then give the level of each weekday.  So a campaign's history is one
grouped aggregate.

Bands are conformal.  The model is fitted again without the latest days, and its
errors on those days, as multiples of each campaign's usual error, tell how far
actual values fall on either side of a forecast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.expr import exact_quantiles
from spendlens.session import materialize

HORIZON = 30
#: Fewer dates than this, or a weekday without any, give no weekly cycle.
LEAST_DATES = 14
#: A table must span so many days before errors can be measured, and backtests go back so many times.
LEAST_SPAN, BACKTESTS = 90, 1
TARGETS = ("sales", "roas")
SUMS = {"n": "1D", "t": "t", "y": "y", "tt": "t * t", "ty": "t * y", "yy": "y * y"}


def daily_targets(lines: DataFrame, latest: dt.date) -> DataFrame:
    """``campaign_id, target, t, y``: values by date; ``t`` counts days from ``latest``."""
    daily = lines.dropDuplicates().groupBy("campaign_id", "date").agg(
        *(F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in ("sales", "spend")))
    roas = F.when(F.col("spend") > 0, F.col("sales") / F.when(F.col("spend") > 0, F.col("spend")))
    return (daily.select("campaign_id", F.datediff("date", F.lit(latest)).alias("t"), F.explode(
        F.create_map(F.lit("sales"), "sales", F.lit("roas"), roas)).alias("target", "y")).where(F.col("y").isNotNull()))


def fit_weekly(values: DataFrame) -> DataFrame:
    """``campaign_id, target, slope, levels, spread``: ``levels`` has one for each weekday."""
    def within(a: str, b: str, ab: str, n: str = "n") -> Column:
        """The sum of products of differences from the mean."""
        return F.col(ab) - F.col(a) * F.col(b) / F.col(n)

    weekdays = (values.groupBy("campaign_id", "target", F.pmod("t", F.lit(7)).alias("weekday"))
                .agg(*(F.sum(F.expr(terms)).alias(name) for name, terms in SUMS.items()))
                .withColumns({"w_tt": within("t", "t", "tt"), "w_ty": within("t", "y", "ty"), "w_yy": within("y", "y", "yy")}))
    cyclic = (F.col("n") >= LEAST_DATES) & (F.size("means") == 7)
    sums = weekdays.groupBy("campaign_id", "target").agg(
        *(F.sum(c).alias(c) for c in (*SUMS, "w_tt", "w_ty", "w_yy")),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct(
            (F.col("t") / F.col("n")).alias("t"), (F.col("y") / F.col("n")).alias("y"))))).alias("means"))
    chosen = sums.withColumns({
        "s_tt": F.when(cyclic, F.col("w_tt")).otherwise(within("t", "t", "tt")),
        "s_ty": F.when(cyclic, F.col("w_ty")).otherwise(within("t", "y", "ty")),
        "s_yy": F.when(cyclic, F.col("w_yy")).otherwise(within("y", "y", "yy"))})
    slope = F.when(F.col("s_tt") > 1e-6, F.col("s_ty") / F.when(F.col("s_tt") > 1e-6, F.col("s_tt"))).otherwise(0.0)
    fitted = chosen.withColumn("slope", slope)

    def level(t: Column, y: Column) -> Column:
        return y - F.col("slope") * t

    overall = level(F.col("t") / F.col("n"), F.col("y") / F.col("n"))
    levels = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda day: F.when(
        cyclic, level(F.element_at("means", day)["t"], F.element_at("means", day)["y"])).otherwise(overall))
    # A short history says little about errors: one more, as large as the mean, keeps the spread above 0.
    missed = F.greatest(F.col("s_yy") - F.col("slope") * F.col("s_ty"), F.lit(0.0)) + F.pow(F.col("y") / F.col("n"), 2)
    return fitted.select("campaign_id", "target", "slope", levels.alias("levels"),
                         F.sqrt(missed / (F.col("n") + 1)).alias("spread"))


def predicted(t: Column) -> Column:
    """The fit at day ``t``, not below 0."""
    return F.greatest(F.get("levels", F.pmod(t, F.lit(7))) + F.col("slope") * t, F.lit(0.0))


def forecast_errors(values: DataFrame, first: int) -> DataFrame:
    """``target, score``: errors in the ``HORIZON`` days from ``first`` on, by a fit on earlier days."""
    model = fit_weekly(values.where(F.col("t") < first))
    later = values.where(F.col("t").between(first, first + HORIZON - 1))
    return later.join(model, ["campaign_id", "target"]).where("spread > 0").select(
        "target", ((F.col("y") - predicted(F.col("t"))) / F.col("spread")).alias("score"))


def seasonal_forecast(lines: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Sales and ROAS of each campaign for the 30 days after its last line, with a band."""
    earliest, latest = lines.agg(F.min("date"), F.max("date")).first()
    latest = latest or dt.date(1970, 1, 1)
    values = materialize(daily_targets(lines, latest))
    span = (latest - earliest).days + 1 if earliest else 0
    tests = [1 - HORIZON * k for k in range(1, BACKTESTS + 1) if span - HORIZON * k >= LEAST_SPAN - HORIZON]
    bounds = {target: [None, None] for target in TARGETS}
    if tests:
        errors = materialize(reduce(DataFrame.unionByName, (forecast_errors(values, first) for first in tests)))
        for target in TARGETS:
            tail = (1 - coverage) / 2
            found = exact_quantiles(errors.where(F.col("target") == target), "score", [tail, 1 - tail])
            bounds[target] = [-2.0, 2.0] if found[0] is None else found

    def bound(k: int) -> Column:
        return F.when(F.col("target") == "sales", F.lit(bounds["sales"][k]).cast("double")).otherwise(
            F.lit(bounds["roas"][k]).cast("double")) * F.col("spread")

    last = lines.groupBy("campaign_id").agg(F.datediff(F.max("date"), F.lit(latest)).alias("last"))
    days = fit_weekly(values).join(last, "campaign_id").withColumn(
        "t", F.explode(F.sequence(F.col("last") + 1, F.col("last") + HORIZON)))
    value = F.col("predicted")
    lower, upper = (F.when(bound(k).isNotNull(), edge) for k, edge in (
        (0, F.least(value, F.greatest(value + bound(0), F.lit(0.0)))), (1, F.greatest(value, value + bound(1)))))
    return days.withColumn("predicted", predicted(F.col("t"))).select(
        "campaign_id", "target", F.date_add(F.lit(latest), F.col("t")).alias("date"), "predicted",
        lower.alias("lower"), upper.alias("upper"))
