"""Review jobs over the raw tables: where spend goes, what changed and what needs attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import experiments, response
from spendlens.operators import reviews as V
from spendlens.operators.campaigns import daily_rollup
from spendlens.plans import report
from spendlens.plans.attribution import journey_attribution
from spendlens.sources.tables import clean, read_table


def campaign_efficiency_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, returns and bids per campaign, match type and keyword, to review bids."""
    return V.keyword_efficiency(read_table(spark, data_dir, "keyword_reports"))


def restated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines that a later ingestion restated, with the change in spend and sales."""
    return V.restated_lines(read_table(spark, data_dir, "campaign_reports"))


def roi_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payback, working capital and tax amounts behind each campaign's returns."""
    return V.return_breakdown(clean(read_table(spark, data_dir, "campaign_reports")))


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per product and day after product costs, fees and advertising."""
    return V.product_profitability(*(read_table(spark, data_dir, name) for name in (
        "product_sales", "product_costs", "campaign_reports")))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns whose sales or returns fell sharply or whose spend overran its budget."""
    return V.performance_alerts(daily_rollup(read_table(spark, data_dir, "campaign_reports")),
                                read_table(spark, data_dir, "budget_bounds"))


def recommendations_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendations grouped by the team that acts on them."""
    return V.recommendations_by_category(report.recommendations(spark, data_dir))


def attribution_by_campaign_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey-attributed revenue next to platform-reported sales, per campaign and day."""
    keys = ["campaign_id", "date"]
    credited = journey_attribution(spark, data_dir).groupBy(
        "campaign_id", F.to_date("timestamp").alias("date")).agg(
        F.sum("attributed_revenue").alias("attributed_revenue"))
    reported = clean(read_table(spark, data_dir, "campaign_reports")).groupBy(*keys).agg(
        F.sum("sales").alias("reported_sales"))
    return V.beside_attribution(credited, reported, keys)


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each experiment's treatment raised the return on spend, with an interval."""
    return experiments.experiment_lift(read_table(spark, data_dir, "experiments"))


def campaign_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's products per day with the product's own sales, prices and costs."""
    return V.campaign_product_days(*(read_table(spark, data_dir, name) for name in (
        "campaign_reports", "product_sales", "product_costs")))


def keyword_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and sales per word and short phrase of all keywords, to bid on or exclude."""
    return V.keyword_phrases(read_table(spark, data_dir, "keyword_reports"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers each pair of campaigns reaches both, to stop paying twice."""
    return V.audience_overlap(read_table(spark, data_dir, "touchpoints"))


def spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each campaign's sales respond to its spend, to see where more still pays."""
    return response.spend_response(read_table(spark, data_dir, "campaign_reports"))
