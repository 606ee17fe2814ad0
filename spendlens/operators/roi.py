"""Return-on-spend measures as column expressions over tables of campaigns.

R is revenue and S ad spend; ``d0(a, b)`` is ``a / b`` when ``b > 0``, else
0.  Each measure is a projection, so a table of any size is scored in one
pass.
"""

from __future__ import annotations

import statistics

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import clip, d0

ANNUAL_DISCOUNT_RATE = 0.12
DAILY_DISCOUNT_RATE = ANNUAL_DISCOUNT_RATE / 365.0
TAX_RATE = 0.25
WORKING_CAPITAL_RATE = 0.15
RECEIVABLE_DAYS, INVENTORY_DAYS, PAYABLE_DAYS = 30, 45, 30
INVENTORY_SHARE = 0.3
# Lifetime value: repeat rate, orders per year, gross margin, periods.
REPEAT_RATE, ORDER_FREQUENCY, GROSS_MARGIN, RETENTION_PERIODS = 0.3, 4.0, 0.35, 3
# Default cost shares of revenue when no cost data is given.
DEFAULT_PLATFORM_FEE_RATE, DEFAULT_FULFILLMENT_RATE, DEFAULT_COGS_RATE = 0.12, 0.08, 0.4
# Blend of true, contribution, lifetime-value, working-capital and tax ROAS.
COMPOSITE_WEIGHTS = (0.3, 0.25, 0.2, 0.15, 0.1)
DEFAULT_VOLATILITY = 0.1
# Lift-test variance and samples per arm assumed by the significance margin.
LIFT_VARIANCE, LIFT_SAMPLES = 0.1, 100


def clv_value(order_value: Column, frequency: float = ORDER_FREQUENCY,
              repeat: float = REPEAT_RATE, margin: float = GROSS_MARGIN,
              periods: int = RETENTION_PERIODS) -> Column:
    """Sum over p = 1..periods of V x frequency x repeat^(p-1) x margin / 1.12^p."""
    factor = sum(frequency * repeat ** (p - 1) * margin / (1 + ANNUAL_DISCOUNT_RATE) ** p
                 for p in range(1, periods + 1))
    return order_value * F.lit(factor)


def working_capital_cost(revenue: Column, spend: Column) -> Column:
    """0.15 x net working capital on a 365-day basis."""
    net = (revenue * RECEIVABLE_DAYS / 365.0 + INVENTORY_SHARE * spend * INVENTORY_DAYS / 365.0
           - spend * PAYABLE_DAYS / 365.0)
    return F.lit(WORKING_CAPITAL_RATE) * net


def tax_adjusted_roas(revenue: Column, spend: Column) -> Column:
    tax = F.greatest(F.lit(0.0), F.lit(TAX_RATE) * (revenue - spend))
    return d0(revenue - tax, spend)


def basic_roas(revenue: Column, spend: Column) -> Column:
    """Revenue over spend, 0 without spend."""
    return d0(revenue, spend)


def true_roas(revenue: Column, spend: Column, platform_fees: Column, fulfillment: Column,
              cogs: Column) -> Column:
    """Revenue net of fees and cost of goods over spend (spend not subtracted)."""
    return d0(revenue - platform_fees - fulfillment - cogs, spend)


def contribution_columns(revenue: Column, spend: Column, variable_costs: Column
                         ) -> dict[str, Column]:
    """Contribution margin, its rate, its ROAS and the break-even ROAS (NULL = never)."""
    margin = revenue - variable_costs - spend
    rate = d0(margin, revenue)
    return {
        "contribution_margin": margin,
        "contribution_margin_rate": rate,
        "contribution_roas": d0(margin, spend),
        "breakeven_roas": F.when(rate > 0, F.lit(1.0) / F.when(rate > 0, rate)),
    }


def clv_roas(order_value: Column, spend: Column) -> Column:
    return d0(clv_value(order_value), spend)


def wc_adjusted_roas(revenue: Column, spend: Column) -> Column:
    """Return after the carrying cost of working capital (365-day basis)."""
    return d0(revenue - working_capital_cost(revenue, spend), spend)


def composite_score(true_r: Column, contribution_r: Column, clv_r: Column, wc_r: Column,
                    tax_r: Column) -> Column:
    w = COMPOSITE_WEIGHTS
    return w[0] * true_r + w[1] * contribution_r + w[2] * clv_r + w[3] * wc_r + w[4] * tax_r


def roi_columns(revenue: Column, spend: Column, platform_fees: Column, fulfillment: Column,
                cogs: Column, order_value: Column) -> dict[str, Column]:
    """The basic, true, contribution, lifetime, working-capital, tax and composite returns."""
    contribution = contribution_columns(revenue, spend, platform_fees + fulfillment + cogs)
    t = true_roas(revenue, spend, platform_fees, fulfillment, cogs)
    c = contribution["contribution_roas"]
    v = clv_roas(order_value, spend)
    wc = wc_adjusted_roas(revenue, spend)
    tax = tax_adjusted_roas(revenue, spend)
    score = composite_score(t, c, v, wc, tax)
    return {
        "basic_roas": basic_roas(revenue, spend),
        "true_roas": t,
        **contribution,
        "customer_lifetime_value": clv_value(order_value),
        "clv_roas": v,
        "wc_adjusted_roas": wc,
        "tax_adjusted_roas": tax,
        "composite_roi_score": score,
        "risk_adjusted_roi": score / F.lit(1.0 + DEFAULT_VOLATILITY),
    }


def with_roi_metrics(true_margin_rows: DataFrame) -> DataFrame:
    """ROI measures per campaign-day from resolved costs.

    Fulfillment is 8% of revenue here (the resolved fulfillment fee is not
    used), and the order value is sales / max(orders, 1).
    """
    r, s = F.col("sales"), F.col("spend")
    v = r / F.greatest(F.col("orders"), F.lit(1)).cast("double")
    cols = roi_columns(r, s, F.col("platform_fees"), F.lit(DEFAULT_FULFILLMENT_RATE) * r,
                       F.col("cost_of_goods_sold"), v)
    return true_margin_rows.withColumns(cols)


FINANCIAL_RUN_COLUMNS = (
    "campaign_id", "platform", "date", "sales", "spend", "orders", "basic_roas", "true_roas",
    "contribution_margin", "contribution_margin_rate", "contribution_roas", "breakeven_roas",
    "customer_lifetime_value", "clv_roas", "wc_adjusted_roas", "tax_adjusted_roas",
    "composite_roi_score", "risk_adjusted_roi")


def composite_roi(lines_clean: DataFrame) -> DataFrame:
    """Per campaign over all dates, the composite ROI from default cost shares."""
    per = lines_clean.groupBy("campaign_id").agg(
        F.sum("sales").cast("double").alias("revenue"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("orders").alias("_orders"))
    r, s = F.col("revenue"), F.col("spend")
    v = r / F.greatest(F.col("_orders"), F.lit(1)).cast("double")
    cols = roi_columns(r, s, DEFAULT_PLATFORM_FEE_RATE * r, DEFAULT_FULFILLMENT_RATE * r,
                       DEFAULT_COGS_RATE * r, v)
    out = per.withColumns(cols)
    return out.select("campaign_id", "revenue", "spend", "basic_roas", "true_roas",
                      "contribution_roas", "clv_roas", "wc_adjusted_roas", "tax_adjusted_roas",
                      "composite_roi_score", "risk_adjusted_roi")


def npv_roas(cash_flows: DataFrame, spend_by_campaign: DataFrame,
             valuation_date: str = "2025-06-01") -> DataFrame:
    """Present value of each campaign's receipts at a date, and ROAS on it."""
    flows = cash_flows.where(F.col("amount").isNotNull())
    days = F.datediff(F.col("date"), F.lit(valuation_date).cast("date")).cast("double")
    pv = F.col("amount") * F.pow(F.lit(1.0 + DAILY_DISCOUNT_RATE), -days)
    per = cash_flows.select("campaign_id").distinct().join(
        flows.groupBy("campaign_id").agg(F.sum(pv).alias("npv_revenue"),
                                         F.sum("amount").alias("total_revenue")),
        "campaign_id", "left")
    out = per.join(spend_by_campaign, "campaign_id", "left").withColumns({
        "npv_revenue": F.coalesce(F.col("npv_revenue"), F.lit(0.0)),
        "total_revenue": F.coalesce(F.col("total_revenue"), F.lit(0.0)),
        "spend": F.coalesce(F.col("spend"), F.lit(0.0)),
    })
    total = F.col("total_revenue")
    return out.select(
        "campaign_id", "npv_revenue", "total_revenue", "spend",
        d0(F.col("npv_revenue"), F.col("spend")).alias("npv_roas"),
        F.when(total != 0, (F.col("npv_revenue") - total) / F.when(total != 0, total))
        .otherwise(F.lit(0.0)).alias("timing_impact"))


def lift_margin(confidence: float = 0.95) -> float:
    """z x sqrt(variance x 2 / samples) for a two-sided normal interval."""
    z = statistics.NormalDist().inv_cdf(0.5 + confidence / 2.0)
    return z * (LIFT_VARIANCE * 2.0 / LIFT_SAMPLES) ** 0.5


def incremental_roas(experiments_clean: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Treatment and control ROAS per experiment, the incremental ROAS, significance."""
    arm = F.col("arm")

    def arm_sum(name: str, col: str) -> Column:
        return F.coalesce(F.sum(F.when(arm == name, F.col(col))), F.lit(0.0))
    per = experiments_clean.groupBy("experiment_id").agg(
        arm_sum("treatment", "revenue").alias("tr"), arm_sum("treatment", "spend").alias("ts"),
        arm_sum("control", "revenue").alias("cr"), arm_sum("control", "spend").alias("cs"))
    moe = lift_margin(confidence)
    out = per.select(
        "experiment_id",
        d0(F.col("tr"), F.col("ts")).alias("treatment_roas"),
        d0(F.col("cr"), F.col("cs")).alias("control_roas"),
        d0(F.col("tr") - F.col("cr"), F.col("ts") - F.col("cs")).alias("incremental_roas"),
        F.lit(moe).alias("margin_of_error"))
    return out.withColumn("significant", F.abs(F.col("incremental_roas")) > F.col("margin_of_error"))


# Industry benchmarks for the five headline returns.
ROI_BENCHMARKS = {"basic_roas": 4.0, "true_roas": 2.5, "contribution_roas": 1.8,
                  "clv_roas": 3.0, "composite_roi_score": 2.5}


def roi_benchmark(composite: DataFrame, benchmarks: dict[str, float] = ROI_BENCHMARKS
                  ) -> DataFrame:
    """Each campaign's five returns against benchmarks, with an overall rating."""
    metrics = list(benchmarks)
    bench = F.create_map(*[x for m in metrics for x in (F.lit(m), F.lit(benchmarks[m]))])
    long = composite.unpivot(["campaign_id"], metrics, "metric", "value").withColumn(
        "benchmark", bench[F.col("metric")])
    long = long.withColumns({
        "ratio": F.col("value") / F.col("benchmark"),
        "difference": F.col("value") - F.col("benchmark"),
    }).withColumn("percentile_estimate", clip(F.lit(50.0) * F.col("ratio"), 0.0, 100.0))
    rated = composite.select(
        "campaign_id",
        (sum((F.col(m) / F.lit(benchmarks[m]) for m in metrics), F.lit(0.0))
         / F.lit(float(len(metrics)))).alias("_mean_ratio"))
    mr = F.col("_mean_ratio")
    rating = (F.when(mr >= 1.2, "Excellent").when(mr >= 1.0, "Good")
              .when(mr >= 0.8, "Average").otherwise("Below Average"))
    return long.join(rated.withColumn("rating", rating).drop("_mean_ratio"), "campaign_id")


def roi_gap_actions(composite: DataFrame) -> DataFrame:
    """One prioritized action per missed return target and campaign."""
    t, c, v, s = (F.col("true_roas"), F.col("contribution_roas"), F.col("clv_roas"),
                  F.col("composite_roi_score"))

    def action(metric: str, value: Column, target: float, cond: Column, priority: Column,
               category: Column) -> Column:
        return F.when(cond, F.struct(F.lit(metric).alias("metric"), value.alias("value"),
                                     F.lit(target).alias("target"),
                                     (F.lit(target) - value).alias("gap"),
                                     priority.alias("priority"), category.alias("category")))
    actions = F.array_compact(F.array(
        action("true_roas", t, 3.0, t < 3.0,
               F.when(t < 1.5, "High").otherwise("Medium"),
               F.when(t < 1.5, "Cost Optimization").otherwise("Revenue Optimization")),
        action("contribution_roas", c, 2.0, c < 2.0, F.lit("High"), F.lit("Margin Improvement")),
        action("clv_roas", v, 4.0, v < 4.0, F.lit("Medium"), F.lit("Customer Retention")),
        action("composite_roi_score", s, 2.0, s < 2.0, F.lit("High"), F.lit("Strategy")),
    ))
    return (composite.select("campaign_id", F.explode(actions).alias("a"))
            .select("campaign_id", "a.metric", "a.value", "a.target", "a.gap", "a.priority",
                    "a.category"))
