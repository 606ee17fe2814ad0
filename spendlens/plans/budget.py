"""Budget jobs: expected returns, covariance, allocations and their reports.

The as-of date is always explicit: by default the latest date of the
campaign reports, never the wall clock.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import budget as B
from spendlens.operators.campaigns import campaign_portfolios, daily_rollup
from spendlens.session import materialize, scratch_path
from spendlens.sources.tables import clean, read_table


@dataclass
class BudgetInputs:
    """Shared inputs of the budget jobs for one as-of date.

    ``daily`` holds the days that the jobs look back on.
    """
    daily: DataFrame
    portfolios: DataFrame
    as_of: dt.date
    bounds: DataFrame

    @property
    def returns(self) -> DataFrame:
        return B.expected_returns(self.daily, self.portfolios, self.as_of)

    @property
    def series(self) -> DataFrame:
        return B.return_series(self.daily, self.returns, self.as_of)


def budget_inputs(spark: SparkSession, data_dir: str, as_of: dt.date | None = None
                  ) -> BudgetInputs:
    """Daily rows, portfolios, bounds and the as-of date (default: latest report date).

    The daily rows and portfolios are stored once, as every job reads them several times.
    """
    lines = read_table(spark, data_dir, "campaign_reports")
    when = as_of if as_of is not None else B.latest_date(lines)
    recent = B.since(when, B.COVARIANCE_WINDOW_DAYS)
    return BudgetInputs(materialize(daily_rollup(lines.where(recent))), materialize(campaign_portfolios(lines)), when,
                        read_table(spark, data_dir, "budget_bounds"))


def expected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected return on spend per portfolio campaign from its last 30 days."""
    return budget_inputs(spark, data_dir).returns


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized covariance of campaigns' daily ROAS per portfolio (long form)."""
    return B.return_covariance(budget_inputs(spark, data_dir).series)


def solved(inputs: BudgetInputs, risk_aversions=(B.DEFAULT_RISK_AVERSION,)) -> DataFrame:
    """Mean-variance shares for every portfolio at the given risk aversions."""
    return B.optimize(inputs.returns, inputs.series, inputs.bounds, risk_aversions)


def optimal_allocation(inputs: BudgetInputs, budget: float = B.DEFAULT_BUDGET) -> DataFrame:
    """Mean-variance allocation of ``budget`` per portfolio, with return, risk and status."""
    return B.mean_variance_allocation(solved(inputs), budget)


def mean_variance_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget split per portfolio maximizing return minus a risk penalty within bounds."""
    return optimal_allocation(budget_inputs(spark, data_dir))


def proportional_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback split in proportion to expected return, clamped and rescaled once."""
    inputs = budget_inputs(spark, data_dir)
    return B.proportional_allocation(inputs.returns, inputs.bounds)


def equal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-case split: the budget divided equally among a portfolio's campaigns."""
    return B.equal_allocation(budget_inputs(spark, data_dir).returns)


def current_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's spend over the last eight dates."""
    inputs = budget_inputs(spark, data_dir)
    return B.current_allocation(inputs.daily, inputs.portfolios, inputs.as_of)


def _comparison(inputs: BudgetInputs, allocation: DataFrame) -> DataFrame:
    current = B.current_allocation(inputs.daily, inputs.portfolios, inputs.as_of)
    return B.allocation_comparison(current, allocation)


def allocation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current against optimal allocation per campaign, with the change."""
    inputs = budget_inputs(spark, data_dir)
    return _comparison(inputs, optimal_allocation(inputs)).drop("_optimal")


def reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns moving more than ten percent, ranked by the size of the move."""
    inputs = budget_inputs(spark, data_dir)
    return reallocation_of(inputs, optimal_allocation(inputs))


def reallocation_of(inputs: BudgetInputs, allocation: DataFrame) -> DataFrame:
    """The same for an allocation that the caller has already."""
    return B.reallocation(_comparison(inputs, allocation), allocation)


def expected_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, ROAS and profit expected from the optimal allocation against the current one."""
    inputs = budget_inputs(spark, data_dir)
    current = B.current_allocation(inputs.daily, inputs.portfolios, inputs.as_of)
    return B.expected_performance(optimal_allocation(inputs), inputs.returns, current)


def diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of the optimal allocation: Herfindahl index and effective campaigns."""
    return B.diversification(optimal_allocation(budget_inputs(spark, data_dir)))


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimal return and risk per portfolio at five risk aversions (one solve job)."""
    out = solved(budget_inputs(spark, data_dir), B.FRONTIER_RISK_AVERSIONS)
    return (out.groupBy("portfolio_id", "risk_aversion")
            .agg(F.max("expected_return").alias("expected_return"),
                 F.max("expected_risk").alias("expected_risk"),
                 F.max("status").alias("status")))


def budget_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget, return and risk of each portfolio under four budget multipliers."""
    return B.budget_scenarios(optimal_allocation(budget_inputs(spark, data_dir)))


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio ROAS of the last 60 days under four adverse scenarios."""
    inputs = budget_inputs(spark, data_dir)
    return B.stress_test(inputs.daily, inputs.portfolios, inputs.as_of)


def bandit_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget by each campaign's running mean reward within its budget bounds."""
    lines = read_table(spark, data_dir, "campaign_reports")
    state = B.reward_state(read_table(spark, data_dir, "reward_events"))
    return B.bandit_allocation(state, campaign_portfolios(lines),
                               read_table(spark, data_dir, "budget_bounds"))


def portfolio_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled ROAS, spend-weighted volatility and risk ratios per portfolio."""
    lines = read_table(spark, data_dir, "campaign_reports")
    inputs = budget_inputs(spark, data_dir)
    return B.portfolio_roas(clean(lines), campaign_portfolios(lines), inputs.series)


BUDGET_RUN_COLUMNS = ("as_of", "method", "portfolio_id", "campaign_id", "mu", "share",
                      "allocation", "current_spend", "change", "expected_return",
                      "expected_risk", "status")


@dataclass
class BudgetResult:
    status: str
    plan: DataFrame
    reallocation: DataFrame | None = None
    expected_performance: DataFrame | None = None
    history_path: str | None = None


def run_budget_optimization(spark: SparkSession, data_dir: str, budget: float = B.DEFAULT_BUDGET,
                            as_of: dt.date | None = None, history_path: str | None = None
                            ) -> BudgetResult:
    """Plan each portfolio's budget and append the run to the allocation history.

    The solved allocation is written once (the append) and every output is
    read from that write, so the solver runs a single time per call.
    """
    inputs = budget_inputs(spark, data_dir, as_of)
    allocation = optimal_allocation(inputs, budget)
    current = B.current_allocation(inputs.daily, inputs.portfolios, inputs.as_of)
    keys = ["portfolio_id", "campaign_id"]
    plan = (inputs.returns.select(*keys, "mu")
            .join(allocation, keys, "left")
            .join(current.select(*keys, "current_spend"), keys, "left")
            .withColumn("current_spend", F.coalesce(F.col("current_spend"), F.lit(0.0)))
            .withColumns({
                "change": F.col("allocation") - F.col("current_spend"),
                "as_of": F.lit(inputs.as_of).cast("date"),
                "method": F.lit("mean_variance"),
            }).select(*BUDGET_RUN_COLUMNS))
    path = history_path or scratch_path(spark, "allocation-history")
    # The history is append-only, and every run reads back its own rows.
    run_id = f"{inputs.as_of.isoformat()}-{uuid.uuid4().hex}"
    plan.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)
    stored = (spark.read.parquet(path).where(F.col("run_id") == run_id)
              .select(*BUDGET_RUN_COLUMNS))
    stored_alloc = stored.select(*keys, "share", "allocation", "expected_return",
                                 "expected_risk", "status")
    comparison = B.allocation_comparison(current, stored_alloc)
    return BudgetResult(
        "success", stored,
        B.reallocation(comparison, stored_alloc),
        B.expected_performance(stored_alloc, inputs.returns, current),
        history_path=path)


def budget_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned allocation per campaign, appended to the allocation history."""
    return run_budget_optimization(spark, data_dir).plan
