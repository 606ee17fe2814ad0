"""Mean-variance shares of portfolios of any size.

A portfolio is optimal if no money gains by moving from one campaign to
another.  Each round finds the campaigns where it would gain most: those with
the highest marginal value that can take more, and those with the lowest that
can give.  The shares of these at most ``PICKED`` campaigns are solved exactly
while all others stay, which raises the objective every time.  Marginal values
need only the portfolio's own daily return, a sum over campaigns, so no task
ever holds a whole portfolio.  A portfolio of up to ``PICKED`` campaigns is
picked as a whole and done after one round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators import optimizer
from spendlens.session import materialize

RIDGE = 0.01
UNDEFINED_COV = 0.01
PICKED = 1000
#: No portfolio can gain more than this, relative to its marginal values, once it is done.
TOLERANCE = 1e-10
PROBLEM = ["portfolio_id", "risk_aversion"]


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def risk_factors(series: DataFrame) -> DataFrame:
    """``factor`` and ``ridge`` of each campaign, from its daily returns.

    The covariance of two campaigns is the product of their factors, plus
    ``ridge`` on the diagonal.  It is 0.01 with fewer than two dates and for a
    single campaign; the ridge applies with no more dates than campaigns or
    with a constant campaign.
    """
    shape = series.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("series")).alias("t"),
        F.bool_or(F.array_min("series") == F.array_max("series")).alias("constant"))
    mean = F.aggregate("series", F.lit(0.0), lambda total, x: total + x) / F.size("series")
    centred = F.transform("series", lambda x: (x - mean) / F.sqrt(F.greatest(F.col("t") - 1, F.lit(1))))
    undefined = (F.col("n") == 1) | (F.col("t") < 2)
    ridge = (F.col("n") > 1) & ((F.col("t") <= F.col("n")) | F.col("constant"))
    return series.join(shape, "portfolio_id").select(
        "portfolio_id", "campaign_id", "n",
        F.when(undefined, F.array(F.lit(UNDEFINED_COV ** 0.5))).otherwise(centred).alias("factor"),
        F.when(ridge, RIDGE).otherwise(0.0).alias("ridge"))


def _first_shares(campaigns: DataFrame) -> DataFrame:
    """Shares within the bounds that sum to 1: what the lower bounds leave goes to the best returns."""
    best = Window.partitionBy(PROBLEM).orderBy(F.col("mu").desc(), "campaign_id")
    top = (campaigns.select(*PROBLEM, "campaign_id", "mu").withColumn("place", F.row_number().over(best))
           .where(F.col("place") <= PICKED).select(*PROBLEM, "campaign_id", F.lit(True).alias("top")))
    marked = campaigns.join(top, [*PROBLEM, "campaign_id"], "left").withColumn("top", F.coalesce("top", F.lit(False)))
    room = F.col("hi") - F.col("lo")
    limits = marked.groupBy(PROBLEM).agg(
        F.sum("lo").alias("low"), F.sum("hi").alias("high"), F.bool_or(room < 0).alias("crossed"),
        F.sum(room).alias("room"), F.sum(F.when(F.col("top"), room).otherwise(0.0)).alias("top_room"))
    left = 1 - F.col("low")
    fits = F.col("top_room") >= left
    part = left / F.when(fits, F.greatest("top_room", F.lit(1e-300))).otherwise(F.greatest("room", F.lit(1e-300)))
    feasible = (F.col("low") <= 1 + 1e-12) & (F.col("high") >= 1 - 1e-12) & ~F.col("crossed")
    share = F.col("lo") + F.when(F.col("top") | ~fits, room * part).otherwise(0.0)
    return marked.join(limits, PROBLEM).select(
        *campaigns.columns, feasible.alias("feasible"), F.when(feasible, share).otherwise(1 / F.col("n")).alias("share"))


def _portfolio_factor(shares: DataFrame) -> DataFrame:
    """Per problem, the sum of the campaigns' factors weighted by their shares."""
    days = (shares.select(*PROBLEM, "share", F.posexplode("factor").alias("day", "value"))
            .groupBy(*PROBLEM, "day").agg(F.sum(F.col("share") * F.col("value")).alias("value")))
    return days.groupBy(PROBLEM).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("day", "value"))), lambda d: d["value"]).alias("whole"))


def _with_marginal_value(shares: DataFrame) -> DataFrame:
    risk = _dot("factor", "whole") + F.col("ridge") * F.col("share")
    return shares.join(_portfolio_factor(shares), PROBLEM).withColumn(
        "marginal", F.col("mu") - 2 * F.col("risk_aversion") * risk)


def _solve(group: pd.DataFrame) -> pd.DataFrame:
    """New shares of the picked campaigns of one problem; the others stay as they are."""
    group = group.sort_values("campaign_id", ignore_index=True)
    factor, share = np.stack(group["factor"].to_numpy(), axis=1), group["share"].to_numpy()
    lam, ridge = float(group["risk_aversion"][0]), float(group["ridge"][0])
    others = np.asarray(group["whole"][0]) - factor @ share if "whole" in group else np.zeros(len(factor))
    solved = optimizer.solve_shares(
        group["mu"].to_numpy() - 2 * lam * factor.T @ others, optimizer.Covariance(factor, ridge), lam,
        group["lo"].to_numpy(), group["hi"].to_numpy(), total=float(share.sum()))
    return group[[*PROBLEM, "campaign_id"]].assign(solved=solved)


SOLVED = "portfolio_id long, risk_aversion double, campaign_id string, solved double"


def _replaced(shares: DataFrame, solved: DataFrame) -> DataFrame:
    return materialize(shares.join(solved, [*PROBLEM, "campaign_id"], "left")
                       .withColumn("share", F.coalesce("solved", "share")).drop("solved"))


def _improved(shares: DataFrame) -> DataFrame | None:
    """One round over portfolios of more than ``PICKED`` campaigns; None if none can gain."""
    takes, gives = F.col("share") < F.col("hi"), F.col("share") > F.col("lo")
    valued = materialize(_with_marginal_value(shares.where(F.col("feasible") & (F.col("n") > PICKED))))
    unsettled = (valued.groupBy(PROBLEM).agg(
        F.max(F.when(takes, F.col("marginal"))).alias("best"), F.min(F.when(gives, F.col("marginal"))).alias("worst"),
        F.greatest(F.max(F.abs("marginal")), F.lit(1.0)).alias("scale"))
        .where(F.col("best") - F.col("worst") > TOLERANCE * F.col("scale")).select(PROBLEM))
    if unsettled.isEmpty():
        return None
    live = valued.join(unsettled, PROBLEM, "left_semi")
    picked = []
    for able, order in ((takes, F.col("marginal").desc()), (gives, F.col("marginal"))):
        place = F.row_number().over(Window.partitionBy(PROBLEM).orderBy(order, "campaign_id"))
        picked.append(live.where(able).withColumn("place", place).where(F.col("place") <= PICKED // 2).drop("place"))
    chosen = picked[0].unionAll(picked[1]).dropDuplicates([*PROBLEM, "campaign_id"])
    return _replaced(shares, chosen.groupBy(PROBLEM).applyInPandas(_solve, SOLVED))


def optimal_shares(campaigns: DataFrame, series: DataFrame, risk_aversions: tuple[float, ...]) -> DataFrame:
    """Shares per portfolio, risk aversion and campaign, with the portfolio's return and risk.

    ``campaigns`` has portfolio_id, campaign_id, mu, lo and hi.  A portfolio
    whose bounds no shares can meet gets equal shares and status ``infeasible``.
    """
    if min(risk_aversions) <= 0:
        raise ValueError("risk aversion must be positive")
    levels = F.explode(F.array(*(F.lit(float(x)) for x in risk_aversions))).alias("risk_aversion")
    shares = materialize(_first_shares(
        campaigns.join(risk_factors(series), ["portfolio_id", "campaign_id"]).select("*", levels)))
    small = shares.where(F.col("feasible") & (F.col("n") <= PICKED)).drop("feasible", "n")
    better = _replaced(shares, small.groupBy(PROBLEM).applyInPandas(_solve, SOLVED))
    while better is not None:
        shares, better = better, _improved(better)
    totals = shares.groupBy(PROBLEM).agg(
        F.sum(F.col("mu") * F.col("share")).alias("expected_return"),
        F.sum(F.col("ridge") * F.col("share") * F.col("share")).alias("own")).join(_portfolio_factor(shares), PROBLEM)
    risk = F.sqrt(_dot("whole", "whole") + F.col("own"))
    return shares.join(totals.withColumn("expected_risk", risk), PROBLEM).select(
        *PROBLEM, "campaign_id", "share", "expected_return", "expected_risk",
        F.when(F.col("feasible"), "optimal").otherwise("infeasible").alias("status"))
