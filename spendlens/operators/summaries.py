"""One-row and per-group summaries of the financial tables for the report.

Exact quantiles go through :func:`spendlens.functions.exact_quantiles`,
which stays in bounded memory on large tables.  Top-k selections are
distributed ``orderBy().limit()`` calls with explicit tie-breakers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import exact_quantiles, guarded_corr, ranks_overall


def campaign_ranking(roi_rows: DataFrame, low_score: float = 1.5) -> DataFrame:
    """Mean composite score per campaign, its rank and top/underperformer flags.

    The per-campaign table is ranked in slices, so no task holds all campaigns.
    """
    per = roi_rows.groupBy("campaign_id").agg(
        F.avg("composite_roi_score").alias("mean_composite_score"))
    # ascending by the negated score, NULL scores last
    keyed = per.withColumns({"_unscored": F.col("mean_composite_score").isNull(),
                             "_score": -F.col("mean_composite_score")})
    return ranks_overall(keyed, ["_unscored", "_score", "campaign_id"]).select(
        "campaign_id", "mean_composite_score", "rank",
        (F.col("rank") <= 5).alias("top_5"), (F.col("rank") <= 10).alias("top_10"),
        (F.col("mean_composite_score") < low_score).alias("underperforming"))


def platform_summary(rows: DataFrame) -> DataFrame:
    """Mean true ROAS, margin rate and health score per platform, 3 places."""
    return rows.groupBy("platform").agg(
        F.bround(F.avg("true_roas"), 3).alias("mean_true_roas"),
        F.bround(F.avg("contribution_margin_rate"), 3).alias("mean_margin_rate"),
        F.bround(F.avg("financial_health_score"), 3).alias("mean_health_score"))


def portfolio_risk(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.avg("contribution_margin_rate").alias("mean_margin_rate"),
        F.sum("wc_carrying_cost").alias("total_carrying_cost"),
        F.avg("roas_rolling_std").alias("mean_volatility"),
        F.min("max_drawdown").alias("worst_drawdown"),
        F.avg("sharpe_ratio").alias("mean_sharpe"))


def roi_distribution(roi_rows: DataFrame) -> DataFrame:
    median, q25, q75 = exact_quantiles(roi_rows, "true_roas", [0.5, 0.25, 0.75])
    x = F.col("true_roas")
    return roi_rows.agg(
        F.avg(x).alias("mean"), F.lit(median).cast("double").alias("median"),
        F.stddev_samp(x).alias("sd"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.lit(q25).cast("double").alias("q25"), F.lit(q75).cast("double").alias("q75"),
        F.count_if(x > 3).alias("above_3"), F.count_if(x < 2).alias("below_2"))


def margin_summary(margin_rows: DataFrame) -> DataFrame:
    (median,) = exact_quantiles(margin_rows, "contribution_margin_rate", [0.5])
    x = F.col("contribution_margin_rate")
    return margin_rows.agg(
        F.avg(x).alias("mean_margin_rate"),
        F.lit(median).cast("double").alias("median_margin_rate"),
        F.count_if(x < 0.2).alias("thin_margins"), F.count_if(x > 0.5).alias("high_margins"))


COST_TYPES = {"platform_fees": "platform_fees", "fulfillment_fees": "fulfillment_fees",
              "cost_of_goods_sold": "cost_of_goods_sold", "ad_spend": "spend"}


def cost_breakdown(margin_rows: DataFrame) -> DataFrame:
    """Each cost's total and its percent share of all four (NULL if total <= 0)."""
    wide = margin_rows.agg(*[F.coalesce(F.sum(src), F.lit(0.0)).alias(name)
                             for name, src in COST_TYPES.items()])
    total = sum((F.col(n) for n in COST_TYPES), F.lit(0.0))
    wide = wide.withColumn("_total", total)
    long = wide.unpivot(["_total"], list(COST_TYPES), "cost_type", "amount")
    return long.select(
        "cost_type", "amount",
        F.when(F.col("_total") > 0, F.lit(100.0) * F.col("amount") / F.when(
            F.col("_total") > 0, F.col("_total"))).alias("share_pct"))


def _edge_mean(rows: DataFrame, column: str, order: list[str], k: int, last: bool) -> float | None:
    cols = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    row = rows.orderBy(*cols).limit(k).agg(F.avg(column).alias("m")).first()
    return None if row is None else row["m"]


def efficiency_volatility_trend(rows: DataFrame, k: int = 10) -> DataFrame:
    """Mean margin efficiency and volatility, and last-k minus first-k means.

    Rows are ordered by (campaign_id, date, platform); the first and last k
    rows are distributed top-k selections.
    """
    order = ["campaign_id", "date", "platform"]
    trends = {}
    for col in ("margin_efficiency", "roas_rolling_std"):
        first = _edge_mean(rows, col, order, k, last=False)
        last = _edge_mean(rows, col, order, k, last=True)
        trends[col] = None if first is None or last is None else last - first
    return rows.agg(
        F.avg("margin_efficiency").alias("mean_margin_efficiency"),
        F.lit(trends["margin_efficiency"]).cast("double").alias("efficiency_trend"),
        F.avg("roas_rolling_std").alias("mean_volatility"),
        F.max("roas_rolling_std").alias("max_volatility"),
        F.lit(trends["roas_rolling_std"]).cast("double").alias("volatility_trend"))


def wc_opportunities(wc_rows: DataFrame) -> DataFrame:
    (p80,) = exact_quantiles(wc_rows, "wc_carrying_cost", [0.8])
    carrying = F.col("wc_carrying_cost")
    high = F.coalesce(F.max(carrying > F.lit(p80)), F.lit(False)) if p80 is not None \
        else F.lit(False)
    return wc_rows.agg(
        F.lit(p80).cast("double").alias("carrying_cost_p80"),
        high.alias("high_carrying_cost"),
        F.coalesce(F.max(F.col("payment_terms_days") > 45), F.lit(False))
        .alias("long_payment_terms"))


def risk_buckets(risk_rows: DataFrame) -> DataFrame:
    p33, p67 = exact_quantiles(risk_rows, "roas_rolling_std", [0.33, 0.67])
    x = F.col("roas_rolling_std")
    lo, hi = F.lit(p33).cast("double"), F.lit(p67).cast("double")
    return risk_rows.agg(
        lo.alias("p33"), hi.alias("p67"),
        F.count_if(x < lo).alias("low_risk"),
        F.count_if((x >= lo) & (x < hi)).alias("medium_risk"),
        F.count_if(x >= hi).alias("high_risk"))


def campaign_margins(roi_rows: DataFrame, k: int = 10) -> DataFrame:
    per = roi_rows.groupBy("campaign_id").agg(
        F.avg("contribution_margin_rate").alias("mean_margin_rate"))
    return per.orderBy("campaign_id").limit(k)


def breakeven(roi_rows: DataFrame, threshold: float = 2.0) -> DataFrame:
    n = F.count(F.lit(1))
    hit = F.count_if(F.col("true_roas") >= threshold)
    return roi_rows.agg(
        n.alias("total_rows"), hit.alias("breakeven_rows"),
        F.when(n > 0, F.lit(100.0) * hit / F.when(n > 0, n)).otherwise(F.lit(0.0))
        .alias("breakeven_pct"))


def spend_sensitivity(roi_rows: DataFrame) -> DataFrame:
    s, r = F.col("spend"), F.col("true_roas")
    m_s, m_r = F.avg(s), F.avg(r)
    sd_s, sd_r = F.stddev_samp(s), F.stddev_samp(r)
    varies = F.min(s) < F.max(s)
    ok = varies & (m_s != 0) & (m_r != 0) & (sd_r != 0) & (sd_s != 0)
    elasticity = F.when(ok, (sd_r / F.when(m_r != 0, m_r)) / (sd_s / F.when(m_s != 0, m_s)))
    return roi_rows.agg(
        F.coalesce(guarded_corr(s, r), F.lit(0.0)).alias("correlation"),
        F.coalesce(elasticity, F.lit(0.0)).alias("spend_elasticity"))


def roas_trend(roi_rows: DataFrame) -> DataFrame:
    latest = roi_rows.agg(F.max("date").alias("m")).first()["m"]
    m = F.lit(latest).cast("date")
    recent = F.avg(F.when(F.col("date") >= F.date_sub(m, 7), F.col("true_roas")))
    earlier = F.avg(F.when(F.col("date") <= F.date_sub(m, 14), F.col("true_roas")))
    out = roi_rows.agg(m.alias("latest_date"), recent.alias("recent_mean"),
                       earlier.alias("earlier_mean"))
    rc, ec = F.col("recent_mean"), F.col("earlier_mean")
    trend = (F.when(rc.isNull() | ec.isNull(), "stable")
             .when(rc > 1.05 * ec, "improving").when(rc < 0.95 * ec, "declining")
             .otherwise("stable"))
    return out.withColumn("trend", trend)
