"""Attribution jobs over the touchpoints table (and campaign reports).

Each job takes a SparkSession and the folder holding the raw tables and
returns a lazy DataFrame, except where a threshold (an exact quantile) must
be known first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import attribution as A
from spendlens.operators import attribution_insights as I
from spendlens.operators import channels, journeys, repeat_purchases
from spendlens.operators.campaigns import daily_rollup, period_filter
from spendlens.session import materialize, scratch_path
from spendlens.sources.tables import read_table

ANALYSIS_START = "2025-09-01"
ANALYSIS_END = "2025-11-30"


def _touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "touchpoints")


def journey_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey-basis ensemble attribution of every distinct touchpoint."""
    return A.ensemble_attribution(_touchpoints(spark, data_dir), basis="journey")


def ensemble_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-basis ensemble weight and credited revenue per distinct touchpoint."""
    out = A.ensemble_attribution(_touchpoints(spark, data_dir), basis="row")
    return out.select("customer_id", "touchpoint_id", "days_to_conversion", "ensemble_weight",
                      "ensemble_weight_normalized", "attributed_revenue")


def attribution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-touchpoint weights and journey features on each row's own conversion."""
    return A.attribution_features(_touchpoints(spark, data_dir)).select(
        *A.ATTRIBUTION_FEATURE_COLUMNS)


def campaign_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign means, flags and interaction terms attached to every touchpoint."""
    tp = A.reusable_touchpoints(_touchpoints(spark, data_dir))
    weighted = A.attribution_weights(tp, basis="row")
    daily = daily_rollup(read_table(spark, data_dir, "campaign_reports"))
    return A.campaign_enrichment(weighted, daily, tp).select(*A.ENRICHMENT_COLUMNS)


ATTRIBUTION_RUN_COLUMNS = (
    "customer_id", "touchpoint_id", "timestamp", "platform", "touchpoint_type", "campaign_id",
    "conversion_value", "days_to_conversion", "normalized_weight", "position_weight",
    "shapley_value", "markov_weight_normalized", "ensemble_weight_normalized",
    "attributed_revenue")


@dataclass
class AttributionResult:
    """Outputs of the attribution branch of a full analysis."""
    status: str
    attribution: DataFrame
    revenue_by_channel: DataFrame | None = None
    weak_touchpoints: DataFrame | None = None
    path: str | None = None
    extras: dict = field(default_factory=dict)


def run_attribution_analysis(spark: SparkSession, data_dir: str, start: str = ANALYSIS_START,
                             end: str = ANALYSIS_END, output_path: str | None = None
                             ) -> AttributionResult:
    """Attribute each journey's value within a period and write the table.

    The period filter runs first (and is pushed into the Parquet scan), so
    journeys are cut at the period's edges.  The per-touchpoint table is
    written to ``output_path`` (default: a new folder under the checkpoint
    folder) and read back, so the side outputs reuse it instead of
    recomputing the journeys.  An empty period gives status ``no_data``.
    """
    tp = period_filter(_touchpoints(spark, data_dir), start, end, column="timestamp")
    attributed = A.ensemble_attribution(tp, basis="journey").select(*ATTRIBUTION_RUN_COLUMNS)
    path = output_path or scratch_path(spark, "attribution")
    attributed.write.parquet(path)
    stored = spark.read.parquet(path)
    if stored.isEmpty():
        return AttributionResult("no_data", stored, path=path)
    return AttributionResult("success", stored, I.revenue_by_channel(stored),
                             I.weak_touchpoints(stored), path=path)


def attribution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey-basis attribution within the analysis period (written, then read)."""
    return run_attribution_analysis(spark, data_dir).attribution


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey-basis attributed revenue per touch type and, separately, per platform."""
    return I.revenue_by_channel(journey_attribution(spark, data_dir))


def stored_journey_attribution(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the journey attribution, stored for jobs that read them several times."""
    return materialize(journey_attribution(spark, data_dir).select(*columns))


def weak_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoints below the exact lower quartile of attributed revenue (to cut)."""
    return I.weak_touchpoints(stored_journey_attribution(spark, data_dir, *I.WEAK_COLUMNS))


def weak_touchpoints_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak touchpoints against a sketch quartile, for bounded memory on very large tables."""
    return I.weak_touchpoints_approx(journey_attribution(spark, data_dir))


def journey_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of journey lengths with each length's share of customers."""
    return I.journey_lengths(A.distinct_touchpoints(
        _touchpoints(spark, data_dir), ("customer_id", "touchpoint_id")))


def touchpoint_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and count of attributed revenue per touch type."""
    return I.touchpoint_efficiency(journey_attribution(spark, data_dir))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common touch-type sequences and the number of distinct sequences."""
    return I.conversion_paths(A.distinct_touchpoints(
        _touchpoints(spark, data_dir),
        ("customer_id", "timestamp", "touchpoint_id", "touchpoint_type")))


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, minimum and maximum days from touch to the journey's conversion."""
    return I.time_to_conversion(stored_journey_attribution(spark, data_dir, "days_to_conversion"))


def model_weight_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weight each attribution model gives a touchpoint."""
    return I.model_weight_means(journey_attribution(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pairwise correlation of the four attribution models' weights."""
    return I.model_agreement(journey_attribution(spark, data_dir))


def attribution_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and central 95% range of attributed revenue."""
    return I.attribution_interval(stored_journey_attribution(spark, data_dir, "attributed_revenue"))


def _customer_clv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tp = A.reusable_touchpoints(_touchpoints(spark, data_dir))
    return I.customer_clv(A.attribution_weights(tp, basis="row", customer_mean_value=True))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per customer and lifetime-scaled credit per touchpoint."""
    return _customer_clv_rows(spark, data_dir).select(
        "touchpoint_id", "customer_id", "clv", "clv_adjusted_attribution")


def campaign_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lifetime value and scaled credit per campaign and touch date."""
    return I.campaign_clv(_customer_clv_rows(spark, data_dir))


def period_touchpoints(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Touchpoints whose timestamp falls on a date in [start, end]."""
    return period_filter(_touchpoints(spark, data_dir), start, end, column="timestamp")


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per channel by the conversions that would be lost without it.

    The transition probabilities between channels are written to a new folder.
    """
    tp = A.reusable_touchpoints(_touchpoints(spark, data_dir), channels.CHANNEL_COLUMNS)
    path = scratch_path(spark, "channel-transitions")
    channels.channel_transitions(tp).write.parquet(path)
    return channels.markov_attribution(tp, spark.read.parquet(path))


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per channel by its fair share of the journeys it took part in."""
    return channels.shapley_attribution(A.valued_touchpoints(
        _touchpoints(spark, data_dir),
        ("customer_id", "touchpoint_id", "platform", "touchpoint_type", "conversion_value")))


def keyword_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey-attributed revenue per keyword against its spend, to steer bids."""
    tp = A.reusable_touchpoints(_touchpoints(spark, data_dir), (
        "customer_id", "touchpoint_id", "touchpoint_type", "timestamp", "keyword_id",
        "conversion_timestamp", "conversion_value"))
    return channels.keyword_attribution(A.attribution_weights(tp, basis="journey"),
                                        read_table(spark, data_dir, "keyword_reports"))


def conversion_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversion's value, shared by the customer's touches in the 30 days before it."""
    return journeys.conversion_credit(_touchpoints(spark, data_dir))


def frequent_subpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of touch types that many journeys share, and how often those convert."""
    return journeys.frequent_subpaths(_touchpoints(spark, data_dir))


def repeat_purchase_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue expected of each customer over the next year."""
    return repeat_purchases.repeat_purchase_value(repeat_purchases.purchases_of(_touchpoints(spark, data_dir)))
