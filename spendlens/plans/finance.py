"""Finance jobs: resolved costs, margins, risk, ROI measures and their summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import finance as FN
from spendlens.operators import roi as R
from spendlens.operators import summaries as G
from spendlens.operators.campaigns import daily_rollup, period_filter
from spendlens.operators.campaigns import unified_dataset as unify
from spendlens.plans import attribution as attribution_jobs
from spendlens.session import materialize, scratch_path
from spendlens.sources.tables import clean, read_table

ANALYSIS_START = "2025-09-01"
ANALYSIS_END = "2025-11-30"


def daily_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily campaign rows: report lines cleaned and summed per campaign-day."""
    return daily_rollup(read_table(spark, data_dir, "campaign_reports"))


def clean_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product cost rows with repeated rows once and NULL numbers 0."""
    return clean(read_table(spark, data_dir, "product_costs"))


def product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product assigned to each campaign."""
    return FN.campaign_product_map(
        read_table(spark, data_dir, "campaign_reports").select("campaign_id"),
        read_table(spark, data_dir, "product_sales").select("asin"))


def campaign_product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic product per campaign when report lines carry no product id."""
    return product_map(spark, data_dir)


def unified_dataset(spark: SparkSession, data_dir: str, start: str = ANALYSIS_START,
                    end: str = ANALYSIS_END) -> DataFrame:
    """Daily campaign rows of a period with that day's mean product costs."""
    daily = period_filter(daily_campaigns(spark, data_dir), start, end)
    return unify(daily, clean_costs(spark, data_dir))


def costed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with product, resolved costs and true margins."""
    return FN.with_true_margins(FN.with_resolved_costs(
        daily_campaigns(spark, data_dir), product_map(spark, data_dir),
        clean_costs(spark, data_dir)))


def true_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved costs, contribution margin and margin-based returns per campaign-day."""
    return costed_rows(spark, data_dir).select(*FN.TRUE_MARGIN_COLUMNS)


def working_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working capital tied up per campaign-day, its carrying cost and adjusted return."""
    return FN.with_working_capital(costed_rows(spark, data_dir)).select(
        *FN.WORKING_CAPITAL_COLUMNS)


def cash_flow_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each campaign-day's sales turn into cash and their discounted value."""
    return FN.with_cash_flow_timing(costed_rows(spark, data_dir)).select(*FN.CASH_FLOW_COLUMNS)


def platform_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform fees by schedule and the profit left per campaign-day."""
    return FN.with_platform_profitability(daily_campaigns(spark, data_dir)).select(
        *FN.PLATFORM_COLUMNS)


def table_roas_sd(daily: DataFrame) -> float | None:
    """Sample deviation of roas over the whole daily table (one scalar)."""
    return daily.agg(F.stddev_samp("roas").alias("sd")).first()["sd"]


def risk_rows(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Daily rows with trailing ROAS risk and drawdown columns."""
    daily = base if base is not None else daily_campaigns(spark, data_dir)
    return FN.with_drawdown(FN.with_rolling_risk(daily, table_roas_sd(daily)))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-row ROAS mean, volatility, Sharpe-style ratio and 95% VaR."""
    return risk_rows(spark, data_dir).select(*FN.RISK_COLUMNS)


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ROAS peak, drawdown, worst drawdown and a 0-100 risk score."""
    return risk_rows(spark, data_dir).select(*FN.DRAWDOWN_COLUMNS)


def feature_matrix(spark: SparkSession, data_dir: str, costed: DataFrame | None = None) -> DataFrame:
    """The wide per campaign-day table with every financial feature column.

    ``costed`` takes :func:`costed_rows` that are stored already.
    """
    rows = costed if costed is not None else costed_rows(spark, data_dir)
    rows = FN.with_cash_flow_timing(FN.with_working_capital(rows))
    rows = FN.with_platform_profitability(rows)
    rows = FN.with_drawdown(FN.with_rolling_risk(rows, table_roas_sd(
        costed if costed is not None else daily_campaigns(spark, data_dir))))
    clv = attribution_jobs.campaign_clv(spark, data_dir)
    rows = FN.with_campaign_clv(rows, clv)
    rows = FN.with_financial_health(FN.with_efficiency(rows))
    numeric = [f for f, t in rows.dtypes if t in ("double", "bigint", "int")]
    return rows.fillna(0, subset=numeric)


def write_feature_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the full wide feature table (all joined columns) and return its path."""
    path = path or scratch_path(spark, "financial-matrix")
    feature_matrix(spark, data_dir).write.parquet(path)
    return path


def financial_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide feature table, then return its key and derived columns."""
    path = write_feature_matrix(spark, data_dir)
    return spark.read.parquet(path).select(*FN.MATRIX_COLUMNS)


def campaign_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend-weighted daily portfolio ROAS and each campaign's correlation with it."""
    return FN.with_portfolio_beta(costed_rows(spark, data_dir)).select(*FN.BETA_COLUMNS)


def roi_rows(spark: SparkSession, data_dir: str, start: str = ANALYSIS_START,
             end: str = ANALYSIS_END, costed: DataFrame | None = None) -> DataFrame:
    """ROI measures per campaign-day of a period."""
    rows = period_filter(costed if costed is not None else costed_rows(spark, data_dir), start, end)
    return R.with_roi_metrics(rows).select(*R.FINANCIAL_RUN_COLUMNS)


@dataclass
class FinancialResult:
    status: str
    roi: DataFrame
    campaign_ranking: DataFrame | None = None
    platform_summary: DataFrame | None = None
    portfolio_risk: DataFrame | None = None
    path: str | None = None


def write_roi(spark: SparkSession, data_dir: str, path: str, start: str = ANALYSIS_START,
              end: str = ANALYSIS_END) -> DataFrame:
    """Write the ROI measures of a period to ``path`` and read them back."""
    roi_rows(spark, data_dir, start, end).write.parquet(path)
    return spark.read.parquet(path)


def run_financial_analysis(spark: SparkSession, data_dir: str, start: str = ANALYSIS_START,
                           end: str = ANALYSIS_END, output_path: str | None = None
                           ) -> FinancialResult:
    """Write the period's ROI table and derive the financial insights from it."""
    path = output_path or scratch_path(spark, "roi")
    stored = write_roi(spark, data_dir, path, start, end)
    if stored.isEmpty():
        return FinancialResult("no_data", stored, path=path)
    return FinancialResult("success", stored, G.campaign_ranking(stored),
                           platform_summary(spark, data_dir), portfolio_risk(spark, data_dir),
                           path=path)


def financial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI measures per campaign-day of the analysis period (written, then read)."""
    return write_roi(spark, data_dir, scratch_path(spark, "roi"))


def composite_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite ROI score per campaign over all dates from default cost shares."""
    return R.composite_roi(clean(read_table(spark, data_dir, "campaign_reports")))


def roi_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's returns against industry benchmarks, with a rating."""
    return R.roi_benchmark(composite_roi(spark, data_dir)).select(
        "campaign_id", "metric", "value", "benchmark", "ratio", "difference",
        "percentile_estimate", "rating")


def roi_gap_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prioritized action per missed return target and campaign."""
    return R.roi_gap_actions(composite_roi(spark, data_dir))


def npv_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present value of each campaign's receipts and the ROAS measured with it."""
    spend = (clean(read_table(spark, data_dir, "campaign_reports"))
             .groupBy("campaign_id").agg(F.sum("spend").cast("double").alias("spend")))
    return R.npv_roas(read_table(spark, data_dir, "cash_flows"), spend)


def incremental_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment, control and incremental ROAS per lift experiment, with significance."""
    return R.incremental_roas(read_table(spark, data_dir, "experiments").dropDuplicates())


def campaign_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns ranked by mean composite ROI in the period, with flags."""
    return G.campaign_ranking(roi_rows(spark, data_dir))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean true ROAS, margin rate and health score per platform."""
    return G.platform_summary(feature_matrix(spark, data_dir))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row margin, carrying cost, volatility, drawdown and Sharpe summary."""
    rows = costed_rows(spark, data_dir)
    rows = FN.with_working_capital(rows)
    rows = FN.with_drawdown(FN.with_rolling_risk(rows, table_roas_sd(
        daily_campaigns(spark, data_dir))))
    return G.portfolio_risk(rows)


def roi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, spread, quartiles and threshold counts of true ROAS in the period."""
    return G.roi_distribution(roi_rows(spark, data_dir))


def margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median margin rate with counts of thin and fat margins."""
    return G.margin_summary(costed_rows(spark, data_dir))


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of fees, goods and ad spend and their percent shares."""
    return G.cost_breakdown(costed_rows(spark, data_dir))


def efficiency_volatility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin efficiency and ROAS volatility, and their change across the table."""
    # stored once, as the summary reads it five times
    return G.efficiency_volatility_trend(materialize(feature_matrix(spark, data_dir).select(
        "campaign_id", "date", "platform", "margin_efficiency", "roas_rolling_std")))


def wc_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for unusually high carrying costs and long payment terms."""
    return G.wc_opportunities(FN.with_working_capital(costed_rows(spark, data_dir)))


def risk_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-days per ROAS volatility tercile."""
    return G.risk_buckets(risk_rows(spark, data_dir))


def campaign_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean margin rate of the first ten campaigns by id."""
    return G.campaign_margins(roi_rows(spark, data_dir))


def breakeven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of campaign-days with true ROAS of at least 2."""
    return G.breakeven(roi_rows(spark, data_dir))


def spend_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of spend and true ROAS, and a spend elasticity."""
    return G.spend_sensitivity(roi_rows(spark, data_dir))


def roas_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the last week's true ROAS improves on the weeks before."""
    return G.roas_trend(roi_rows(spark, data_dir))

