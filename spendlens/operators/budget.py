"""Budget allocation across the campaigns of each portfolio.

The daily fact table is reduced on Spark to per-campaign expected returns
and short daily return series (at most 61 dates); only those reach the
optimizer.  Every operator handles many portfolios in one job:
windows and groups are keyed by portfolio_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import clip, d0
from spendlens.operators.allocation import RIDGE, UNDEFINED_COV, optimal_shares

# The return of a campaign on a date without a row.
GAP_FILL = 3.0
DEFAULT_BUDGET = 100_000.0
DEFAULT_RISK_AVERSION = 0.5
RETURN_WINDOW_DAYS = 30
COVARIANCE_WINDOW_DAYS = 60
CURRENT_WINDOW_DAYS = 7
SHARPE_DEFAULT = 1.0
FRONTIER_RISK_AVERSIONS = (0.1, 0.3, 0.5, 0.7, 0.9)
# Budget multipliers of the scenario table.
BUDGET_SCENARIOS = (("Conservative", 0.8), ("Current", 1.0), ("Aggressive", 1.2),
                    ("Expansion", 1.5))
# ROAS multipliers of the stress scenarios.
STRESS_SCENARIOS = (("market_downturn", 0.8), ("competition", 0.85),
                    ("cost_inflation", 0.9), ("fee_increase", 0.95))
BANDIT_DEFAULT_MIN, BANDIT_DEFAULT_MAX = 0.0, 10_000.0
EQUAL_SPLIT_RISK = 0.1
# Return subtracted before dividing by volatility in the portfolio Sharpe ratio.
PORTFOLIO_RISK_FREE = 0.12


def latest_date(reports: DataFrame) -> dt.date | None:
    """The as-of date: the latest date of the report lines or daily rows."""
    return reports.agg(F.max("date").alias("m")).first()["m"]


def since(as_of: dt.date, days: int) -> Column:
    """True for dates from ``days`` before the as-of date on."""
    return F.col("date") >= F.date_sub(F.lit(as_of).cast("date"), days)


def expected_returns(daily: DataFrame, portfolios: DataFrame, as_of: dt.date,
                     window_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """mu = mean(true_roas) x (1 + 0.1 x mean(sharpe)) over the last window.

    true_roas is the daily roas and the Sharpe ratio is 1, so mu is 1.1 x
    the mean daily ROAS.  Campaigns without a portfolio are left out.
    """
    recent = daily.where(since(as_of, window_days)).select(
        "campaign_id", F.col("roas").alias("true_roas"), F.lit(SHARPE_DEFAULT).alias("sharpe"))
    per = recent.groupBy("campaign_id").agg(
        (F.avg("true_roas") * (F.lit(1.0) + F.lit(0.1) * F.avg("sharpe"))).alias("mu"),
        F.count(F.lit(1)).alias("days"))
    return per.join(portfolios, "campaign_id").select("portfolio_id", "campaign_id", "mu", "days")


def return_series(daily: DataFrame, campaigns: DataFrame, as_of: dt.date,
                  window_days: int = COVARIANCE_WINDOW_DAYS) -> DataFrame:
    """Per (portfolio, campaign) the daily ROAS over the portfolio's dates.

    A portfolio's dates are the distinct dates in the window on which any of
    its campaigns has a row; a campaign without a row that day gets 3.0.
    The grid is an equi-join of a portfolio's dates with its campaigns, so
    it is bounded by (dates in the window) x (campaigns in the portfolio).
    """
    keys = campaigns.select("portfolio_id", "campaign_id")
    per_day = (daily.where(since(as_of, window_days)).join(keys, "campaign_id")
               .groupBy("portfolio_id", "campaign_id", "date")
               .agg(F.avg("roas").alias("value")))
    dates = per_day.select("portfolio_id", "date").distinct()
    grid = dates.join(keys, "portfolio_id")
    filled = (grid.join(per_day, ["portfolio_id", "campaign_id", "date"], "left")
              .withColumn("value", F.coalesce(F.col("value"), F.lit(GAP_FILL))))
    ordered = F.array_sort(F.collect_list(F.struct("date", "value")))
    return filled.groupBy("portfolio_id", "campaign_id").agg(
        F.transform(ordered, lambda s: s["value"]).alias("series"))


def return_covariance(series: DataFrame) -> DataFrame:
    """Long covariance table (portfolio_id, campaign_a, campaign_b, cov).

    Each campaign's series is centred once; a pair's covariance is the dot
    product of two centred arrays.  Pairs are formed within a portfolio
    only, as the matrix itself requires.
    """
    t = F.size("series")
    mean = F.aggregate("series", F.lit(0.0), lambda acc, x: acc + x) / t
    centred = series.withColumns({
        "_t": t,
        "_centred": F.transform("series", lambda x: x - mean),
        "_constant": F.array_min("series") == F.array_max("series"),
    })
    port = Window.partitionBy("portfolio_id")
    centred = centred.withColumns({
        "_n": F.count(F.lit(1)).over(port),
        "_any_constant": F.max(F.col("_constant").cast("int")).over(port) == 1,
    })
    a = centred.select("portfolio_id", F.col("campaign_id").alias("campaign_a"),
                       F.col("_centred").alias("xa"), "_t", "_n", "_any_constant")
    b = centred.select("portfolio_id", F.col("campaign_id").alias("campaign_b"),
                       F.col("_centred").alias("xb"))
    pairs = a.join(b, "portfolio_id")
    dot = F.aggregate(F.zip_with("xa", "xb", lambda x, y: x * y), F.lit(0.0),
                      lambda acc, x: acc + x)
    sample = F.when(F.col("_t") >= 2, dot / (F.col("_t") - 1)).otherwise(
        F.lit(UNDEFINED_COV))
    ridge = F.when((F.col("campaign_a") == F.col("campaign_b"))
                   & ((F.col("_t") <= F.col("_n")) | F.col("_any_constant")),
                   F.lit(RIDGE)).otherwise(F.lit(0.0))
    cov = F.when(F.col("_n") == 1, F.lit(UNDEFINED_COV)).otherwise(sample + ridge)
    return pairs.select("portfolio_id", "campaign_a", "campaign_b", cov.alias("cov"))


def share_bounds(campaigns: DataFrame, bounds: DataFrame) -> DataFrame:
    """lo and hi share bounds per campaign; NULL or missing give 0 and 1."""
    b = bounds.select("campaign_id", "min_share", "max_share")
    return (campaigns.join(b, "campaign_id", "left")
            .withColumn("lo", F.coalesce(F.col("min_share"), F.lit(0.0)))
            .withColumn("hi", F.coalesce(F.col("max_share"), F.lit(1.0)))
            .drop("min_share", "max_share"))


def optimize(returns: DataFrame, series: DataFrame, bounds: DataFrame,
             risk_aversions: tuple[float, ...] = (DEFAULT_RISK_AVERSION,)) -> DataFrame:
    """Mean-variance shares per portfolio and risk aversion (see :func:`optimal_shares`)."""
    return optimal_shares(share_bounds(returns, bounds).drop("days"), series, risk_aversions)


def mean_variance_allocation(solved: DataFrame, budget: float = DEFAULT_BUDGET) -> DataFrame:
    risk = F.col("expected_risk")
    return solved.select(
        "portfolio_id", "campaign_id", "share",
        (F.col("share") * F.lit(budget)).alias("allocation"), "expected_return", "expected_risk",
        F.when(risk != 0, F.col("expected_return") / F.when(risk != 0, risk))
        .otherwise(F.lit(0.0)).alias("sharpe"),
        "status")


def proportional_allocation(returns: DataFrame, bounds: DataFrame,
                            budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Shares in proportion to mu, clamped to bounds and rescaled once."""
    port = Window.partitionBy("portfolio_id")
    df = share_bounds(returns, bounds)
    n = F.count(F.lit(1)).over(port)
    mu_sum = F.sum("mu").over(port)
    df = df.withColumn("_raw", F.when(mu_sum > 0, F.col("mu") / F.when(mu_sum > 0, mu_sum))
                       .otherwise(F.lit(1.0) / n))
    df = df.withColumn("_clamped", F.least(F.greatest(F.col("_raw"), F.col("lo")), F.col("hi")))
    c_sum = F.sum("_clamped").over(port)
    df = df.withColumn("share", F.when(c_sum != 0, F.col("_clamped") / F.when(c_sum != 0, c_sum))
                       .otherwise(F.lit(1.0) / n))
    df = df.withColumns({
        "allocation": F.col("share") * F.lit(budget),
        "within_bounds": (F.col("share") >= F.col("lo")) & (F.col("share") <= F.col("hi")),
        "expected_return": F.sum(F.col("share") * F.col("mu")).over(port),
        "risk": F.coalesce(F.stddev_pop("mu").over(port), F.lit(0.0)),
    })
    return df.select("portfolio_id", "campaign_id", "share", "allocation", "within_bounds",
                     "expected_return", "risk")


def equal_allocation(returns: DataFrame, budget: float = DEFAULT_BUDGET) -> DataFrame:
    port = Window.partitionBy("portfolio_id")
    return returns.select(
        "portfolio_id", "campaign_id",
        (F.lit(budget) / F.count(F.lit(1)).over(port)).alias("allocation"),
        F.avg("mu").over(port).alias("expected_return"),
        F.lit(EQUAL_SPLIT_RISK).alias("risk"))


def current_allocation(daily: DataFrame, portfolios: DataFrame, as_of: dt.date,
                       window_days: int = CURRENT_WINDOW_DAYS) -> DataFrame:
    """Spend per campaign over the last eight dates (as-of minus 7 days on)."""
    per = (daily.where(since(as_of, window_days)).groupBy("campaign_id")
           .agg(F.sum("spend").alias("current_spend")))
    return per.join(portfolios, "campaign_id").select("portfolio_id", "campaign_id",
                                                      "current_spend")


def allocation_comparison(current: DataFrame, allocation: DataFrame) -> DataFrame:
    keys = ["portfolio_id", "campaign_id"]
    both = (current.select(*keys, "current_spend")
            .join(allocation.select(*keys, "allocation", F.lit(True).alias("_optimal")),
                  keys, "full_outer"))
    cur = F.coalesce(F.col("current_spend"), F.lit(0.0))
    alloc = F.coalesce(F.col("allocation"), F.lit(0.0))
    out = both.select(*keys, cur.alias("current_spend"), alloc.alias("allocation"),
                      (alloc - cur).alias("difference"),
                      F.coalesce(F.col("_optimal"), F.lit(False)).alias("_optimal"))
    c = F.col("current_spend")
    return out.withColumn(
        "change_pct", F.when(c > 0, F.lit(100.0) * F.col("difference") / F.when(c > 0, c))
        .otherwise(F.lit(0.0)))


def reallocation(comparison: DataFrame, allocation: DataFrame) -> DataFrame:
    """Optimal campaigns moving more than 10% from current spend, ranked per portfolio."""
    ret = allocation.groupBy("portfolio_id").agg(F.max("expected_return").alias("_ret"))
    moves = comparison.where(F.col("_optimal") & (
        F.abs(F.col("difference")) > F.lit(0.1) * F.col("current_spend")))
    port = Window.partitionBy("portfolio_id")
    ranked = moves.withColumns({
        "rank": F.row_number().over(port.orderBy(F.abs(F.col("difference")).desc(),
                                                 F.col("campaign_id").asc())).cast("int"),
        "total_abs_change": F.sum(F.abs(F.col("difference"))).over(port),
    })
    return ranked.join(ret, "portfolio_id", "left").select(
        "portfolio_id", "campaign_id", "current_spend", "allocation", "difference", "rank",
        (F.col("rank") <= 3).alias("top_3"), "total_abs_change",
        (F.col("_ret") - F.lit(1.0)).alias("improvement_potential"))


def expected_performance(allocation: DataFrame, returns: DataFrame,
                         current: DataFrame) -> DataFrame:
    mu = returns.select("portfolio_id", "campaign_id", "mu")
    keys = ["portfolio_id", "campaign_id"]
    opt = (allocation.join(mu, keys, "left")
           .withColumn("mu", F.coalesce(F.col("mu"), F.lit(1.0)))
           .groupBy("portfolio_id")
           .agg(F.sum("allocation").alias("spend"),
                F.sum(F.col("allocation") * F.col("mu")).alias("revenue")))
    cur = (current.join(mu, keys, "left")
           .withColumn("mu", F.coalesce(F.col("mu"), F.lit(1.0)))
           .groupBy("portfolio_id")
           .agg(F.sum(F.col("current_spend") * F.col("mu")).alias("_cr"),
                F.sum("current_spend").alias("_cs")))
    out = opt.join(cur, "portfolio_id", "left").withColumns({
        "roas": d0(F.col("revenue"), F.col("spend")),
        "profit": F.col("revenue") - F.col("spend"),
        "current_roas": F.coalesce(F.when(F.col("_cs") != 0, F.col("_cr") / F.when(
            F.col("_cs") != 0, F.col("_cs"))), F.lit(0.0)),
    })
    out = out.withColumn("gap", F.col("roas") - F.col("current_roas"))
    cr = F.col("current_roas")
    return out.select("portfolio_id", "spend", "revenue", "roas", "profit", "current_roas", "gap",
                      F.when(cr > 0, F.lit(100.0) * F.col("gap") / F.when(cr > 0, cr))
                      .otherwise(F.lit(0.0)).alias("gap_pct"))


def diversification(allocation: DataFrame) -> DataFrame:
    per = allocation.groupBy("portfolio_id").agg(
        (F.sum(F.col("allocation") * F.col("allocation"))
         / F.pow(F.sum("allocation"), 2)).alias("concentration"))
    h = F.col("concentration")
    return per.select("portfolio_id", "concentration", (F.lit(1.0) - h).alias(
        "diversification_score"), F.floor(F.lit(1.0) / h).cast("bigint").alias(
        "effective_campaigns"))


def _scenario_array(pairs) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(m)).alias("m"))
                     for name, m in pairs])


def budget_scenarios(allocation: DataFrame, budget: float = DEFAULT_BUDGET) -> DataFrame:
    """Budget, return and risk under budget multipliers (no join: exploded literals)."""
    per = allocation.groupBy("portfolio_id").agg(F.max("expected_return").alias("r"),
                                                  F.max("expected_risk").alias("s"))
    ex = per.select("portfolio_id", "r", "s", F.explode(_scenario_array(BUDGET_SCENARIOS))
                    .alias("sc"))
    m = F.col("sc.m")
    return ex.select("portfolio_id", F.col("sc.name").alias("scenario"), m.alias("multiplier"),
                     (F.lit(budget) * m).alias("budget"),
                     (F.col("r") * F.pow(m, 0.8)).alias("expected_return"),
                     (F.col("s") * F.pow(m, 0.5)).alias("expected_risk"))


def stress_test(daily: DataFrame, portfolios: DataFrame, as_of: dt.date,
                window_days: int = COVARIANCE_WINDOW_DAYS) -> DataFrame:
    per = (daily.where(since(as_of, window_days)).join(portfolios, "campaign_id")
           .groupBy("portfolio_id")
           .agg(d0(F.sum("sales"), F.sum("spend")).alias("baseline_roas")))
    ex = per.select("portfolio_id", "baseline_roas",
                    F.explode(_scenario_array(STRESS_SCENARIOS)).alias("sc"))
    stressed = F.col("baseline_roas") * F.col("sc.m")
    return ex.select("portfolio_id", F.col("sc.name").alias("scenario"),
                     F.col("sc.m").alias("factor"), "baseline_roas",
                     stressed.alias("stressed_roas"),
                     (stressed - F.col("baseline_roas")).alias("impact"))


def reward_state(rewards: DataFrame) -> DataFrame:
    """Count and sum of non-null rewards per campaign (replayed events once)."""
    return (rewards.dropDuplicates(["event_id"]).where(F.col("reward").isNotNull())
            .groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("rewards"), F.sum("reward").alias("reward_sum")))


def bandit_allocation(state: DataFrame, portfolios: DataFrame, bounds: DataFrame) -> DataFrame:
    """Budget by running mean reward with a one-observation prior of 1.0.

    value = (1 + sum of rewards) / (1 + n).  The pool is the sum of the
    campaigns' maximum budgets; each allocation is its value share of the
    pool clipped to its bounds (its minimum when the values sum to <= 0).
    """
    b = bounds.select("campaign_id", "min_budget", "max_budget")
    df = (state.join(portfolios, "campaign_id").join(b, "campaign_id", "left")
          .withColumns({
              "value": (F.lit(1.0) + F.col("reward_sum")) / (F.lit(1.0) + F.col("rewards")),
              "lo": F.coalesce(F.col("min_budget"), F.lit(BANDIT_DEFAULT_MIN)),
              "hi": F.coalesce(F.col("max_budget"), F.lit(BANDIT_DEFAULT_MAX)),
          }))
    port = Window.partitionBy("portfolio_id")
    total = F.sum("value").over(port)
    pool = F.sum("hi").over(port)
    alloc = F.when(total > 0, clip(F.col("value") / F.when(total > 0, total) * pool,
                                   F.col("lo"), F.col("hi"))).otherwise(F.col("lo"))
    return df.select("portfolio_id", "campaign_id", F.col("rewards").cast("bigint"),
                     "value", alloc.alias("allocation"))


def portfolio_variance(series: DataFrame, weights: DataFrame) -> DataFrame:
    """The variance of each portfolio's weighted return, as ``_var``.

    Equal to the quadratic form of :func:`return_covariance` with the weights
    ``w``, but taken from the portfolio's own daily return, so the work grows
    with the campaigns and not with their pairs.
    """
    shape = series.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.size("series")).alias("_t"),
        F.bool_or(F.array_min("series") == F.array_max("series")).alias("_any_constant"))
    held = series.join(weights, ["portfolio_id", "campaign_id"])
    sums = held.groupBy("portfolio_id").agg(
        F.sum("w").alias("_sum"), F.sum(F.col("w") * F.col("w")).alias("_squares"))
    returns = (held.select("portfolio_id", "w", F.posexplode("series").alias("_day", "_value"))
               .groupBy("portfolio_id", "_day").agg(F.sum(F.col("w") * F.col("_value")).alias("_return"))
               .groupBy("portfolio_id").agg(F.var_samp("_return").alias("_sample")))
    ridge = F.when((F.col("_t") <= F.col("_n")) | F.col("_any_constant"),
                   RIDGE * F.col("_squares")).otherwise(0.0)
    undefined = UNDEFINED_COV * F.col("_sum") * F.col("_sum")
    var = (F.when(F.col("_n") == 1, undefined)
           .otherwise(F.when(F.col("_t") >= 2, F.col("_sample")).otherwise(undefined) + ridge))
    return (shape.join(sums, "portfolio_id").join(returns, "portfolio_id")
            .select("portfolio_id", var.alias("_var")))


def portfolio_roas(lines_clean: DataFrame, portfolios: DataFrame, series: DataFrame) -> DataFrame:
    """Pooled ROAS, spend-weighted volatility, Sharpe-style and diversification ratios."""
    per = (lines_clean.groupBy("campaign_id")
           .agg(F.sum("sales").alias("r"), F.sum("spend").alias("s"))
           .join(portfolios, "campaign_id"))
    port = Window.partitionBy("portfolio_id")
    total = F.sum("s").over(port)
    per = per.withColumn("w", F.when(total != 0, F.col("s") / F.when(total != 0, total))
                         .otherwise(F.lit(1.0) / F.count(F.lit(1)).over(port)))
    var = portfolio_variance(series, per.select("portfolio_id", "campaign_id", "w"))
    head = per.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("campaigns"), d0(F.sum("r"), F.sum("s")).alias("roas"))
    out = head.join(var, "portfolio_id", "left").withColumn(
        "portfolio_std", F.sqrt(F.greatest(F.coalesce(F.col("_var"), F.lit(0.0)), F.lit(0.0))))
    std = F.col("portfolio_std")
    excess = F.col("roas") - F.lit(PORTFOLIO_RISK_FREE)
    out = out.withColumn("sharpe_ratio",
                         F.when(std > 0, excess / F.when(std > 0, std)).otherwise(F.lit(0.0)))
    return out.select(
        "portfolio_id", "campaigns", "roas", "portfolio_std", "sharpe_ratio",
        (F.col("roas") * (F.lit(1.0) + F.lit(0.1) * F.col("sharpe_ratio")))
        .alias("risk_adjusted_roas"),
        (F.col("campaigns") / (F.lit(1.0) + std)).alias("diversification_ratio"))
