"""Recommendations, KPIs, executive summary and health score for the report.

Inputs are the analysis tables; every output here is a handful of rows.
Evidence counts and headline figures are one-row aggregates computed on
Spark; only those scalars reach the driver to assemble the report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDATION_SCHEMA = ("rule string, priority string, category string, evidence bigint, "
                         "title string, detail string")

# Rule name, priority, category, title and a detail template taking the evidence count.
RULES = {
    "weak_touchpoints": ("High", "attribution", "Rework or cut weak touchpoints",
                         "{n} touchpoints earn less attributed revenue than the lower quartile."),
    "underperforming_campaigns": ("High", "financial", "Fix underperforming campaigns",
                                  "{n} campaigns have a mean composite ROI score below 1.5."),
    "budget_reallocation": ("Medium", "budget", "Move budget to the optimal allocation",
                            "{n} campaigns would change spend by more than ten percent."),
    "declining_forecast": ("Medium", "forecast", "Act on declining forecasts",
                           "{n} campaign forecasts slope downward."),
    "data_quality": ("Medium", "data", "Keep data-quality checks running",
                     "Review nulls, duplicates and negative values in the raw tables."),
    "model_retraining": ("Low", "models", "Refit the models on fresh data",
                         "Refit attribution and performance models as new data lands."),
}


def recommendations(spark: SparkSession, evidence: dict[str, int]) -> DataFrame:
    """One row per rule that fires; data_quality and model_retraining always fire.

    ``evidence`` maps the four data-driven rules to the number of rows behind
    them; a rule fires when its count is positive.
    """
    rows = []
    for rule, (priority, category, title, detail) in RULES.items():
        if rule in ("data_quality", "model_retraining"):
            rows.append((rule, priority, category, None, title, detail))
            continue
        n = int(evidence.get(rule) or 0)
        if n > 0:
            rows.append((rule, priority, category, n, title, detail.format(n=n)))
    return spark.createDataFrame(rows, RECOMMENDATION_SCHEMA)


def recommendation_rollup(recs: DataFrame) -> DataFrame:
    """Counts by priority, a roadmap of rule names and the overall confidence."""
    p = F.col("priority")

    def rules_where(cond):
        return F.array_sort(F.collect_list(F.when(cond, F.col("rule"))))
    agg = recs.agg(
        F.count_if(p == "High").alias("high"), F.count_if(p == "Medium").alias("medium"),
        F.count_if(~p.isin("High", "Medium") | p.isNull()).alias("low"),
        rules_where(p == "High").alias("immediate"),
        rules_where(p == "Medium").alias("short_term"),
        rules_where(~p.isin("High", "Medium") | p.isNull()).alias("long_term"))
    h = F.col("high")
    tier = F.when(h >= 3, "high").when(h >= 1, "medium").otherwise("low")
    return agg.select(
        "high", "medium", "low", "immediate", "short_term", "long_term",
        tier.alias("confidence"), tier.alias("impact_tier"),
        F.when(h >= 3, "30-60 days").when(h >= 1, "60-90 days").otherwise("90+ days")
        .alias("timeline"))


SUMMARY_SCHEMA = ("mean_true_roas double, mean_contribution_roas double, total_revenue double, "
                  "total_spend double, portfolio_return double, portfolio_risk double, "
                  "issues bigint, opportunities bigint, next_actions array<string>, status string")


def portfolios_of(allocation: DataFrame, *more: str) -> DataFrame:
    """Each portfolio once, with the return, risk and ``more`` that its rows repeat."""
    return allocation.groupBy("portfolio_id").agg(
        *(F.max(c).alias(c) for c in ("expected_return", "expected_risk", *more)))


def executive_summary(spark: SparkSession, roi_rows: DataFrame, allocation: DataFrame,
                      recs: DataFrame) -> DataFrame:
    fin = roi_rows.agg(F.avg("true_roas").alias("t"), F.avg("contribution_roas").alias("c"),
                       F.sum("sales").alias("r"), F.sum("spend").alias("s")).first()
    port = portfolios_of(allocation).agg(F.avg("expected_return").alias("er"),
                                         F.avg("expected_risk").alias("rk")).first()
    rec = recs.agg(
        F.count_if(F.col("priority") == "High").alias("issues"),
        F.count_if(F.col("priority") == "Medium").alias("opps"),
        F.slice(F.array_sort(F.collect_list(F.when(F.col("priority") == "High", F.col("rule")))),
                1, 2).alias("next")).first()
    issues = int(rec["issues"])
    status = "needs_attention" if issues > 3 else "moderate_risk" if issues > 1 else "healthy"
    row = (fin["t"], fin["c"], fin["r"], fin["s"], port["er"], port["rk"], issues,
           int(rec["opps"]), list(rec["next"]), status)
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


KPI_SCHEMA = "section string, kpi string, value double"


def kpi_table(spark: SparkSession, roi_rows: DataFrame, wc_rows: DataFrame,
              attribution: DataFrame, allocation: DataFrame, matrix_rows: DataFrame
              ) -> DataFrame:
    """The report's KPIs in four sections as (section, kpi, value) rows."""
    fin = roi_rows.agg(
        F.sum("spend").alias("total_spend"), F.sum("sales").alias("total_revenue"),
        F.avg("true_roas").alias("mean_true_roas"),
        F.avg("contribution_roas").alias("mean_contribution_roas"),
        F.avg("clv_roas").alias("mean_clv_roas"),
        F.avg("composite_roi_score").alias("mean_composite_score"),
        F.sum("orders").alias("orders"),
        F.avg("customer_lifetime_value").alias("mean_clv")).first()
    carrying = wc_rows.agg(F.sum("wc_carrying_cost").alias("c")).first()["c"]
    journeys = attribution.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    mean_len = journeys.agg(F.avg("n").alias("m")).first()["m"]
    total_attr = attribution.agg(F.sum("attributed_revenue").alias("t")).first()["t"]
    per_platform = attribution.groupBy("platform").agg(F.sum("attributed_revenue").alias("r"))
    plat = per_platform.agg(F.count(F.lit(1)).alias("k"), F.stddev_pop("r").alias("sd"),
                            F.avg("r").alias("m")).first()
    synergy = 0.0
    if plat["k"] and plat["k"] > 1 and plat["m"]:
        synergy = plat["sd"] / plat["m"]
    port = (portfolios_of(allocation, "sharpe")
            .agg(F.avg("expected_return").alias("r"), F.avg("expected_risk").alias("k"),
                 F.avg("sharpe").alias("s")).first())
    margin_eff = matrix_rows.agg(F.avg("margin_efficiency").alias("m")).first()["m"]
    spend = fin["total_spend"] or 0.0
    orders = fin["orders"] or 0

    def f(x):
        return None if x is None else float(x)
    rows = [
        ("financial", "total_spend", f(fin["total_spend"])),
        ("financial", "total_revenue", f(fin["total_revenue"])),
        ("financial", "total_carrying_cost", f(carrying)),
        ("financial", "total_tax_shield", 0.25 * spend),
        ("financial", "mean_true_roas", f(fin["mean_true_roas"])),
        ("financial", "mean_contribution_roas", f(fin["mean_contribution_roas"])),
        ("financial", "mean_clv_roas", f(fin["mean_clv_roas"])),
        ("financial", "mean_composite_score", f(fin["mean_composite_score"])),
        ("attribution", "mean_journey_length", f(mean_len)),
        ("attribution", "total_attributed_revenue", f(total_attr)),
        ("attribution", "attribution_efficiency",
         None if not mean_len else min(1.0, 1.0 / mean_len)),
        ("attribution", "channel_synergy", float(synergy)),
        ("portfolio", "expected_return", f(port["r"])),
        ("portfolio", "expected_risk", f(port["k"])),
        ("portfolio", "sharpe", f(port["s"])),
        ("portfolio", "campaigns", float(allocation.count())),
        ("portfolio", "improvement", None if port["r"] is None else port["r"] - 1.0),
        ("efficiency", "cost_per_order", spend / orders if orders > 0 else 0.0),
        ("efficiency", "mean_clv", f(fin["mean_clv"])),
        ("efficiency", "mean_margin_efficiency", f(margin_eff)),
    ]
    return spark.createDataFrame(rows, KPI_SCHEMA)


HEALTH_SCHEMA = ("mean_true_roas double, mean_journey_length double, mean_model_score double, "
                 "roas_points int, journey_points int, model_points int, health_score double")


def health_score(spark: SparkSession, mean_true_roas: float | None,
                 mean_journey_length: float | None, mean_model_score: float | None
                 ) -> DataFrame:
    """50 plus points for ROAS, short journeys and model quality, clipped to 0-100."""
    r = mean_true_roas
    roas_points = 0 if r is None else 20 if r > 3 else 10 if r > 2 else -15 if r < 1.5 else 0
    journey_points = 10 if mean_journey_length is not None and mean_journey_length < 3 else 0
    m = mean_model_score
    model_points = 0 if m is None else 15 if m > 0.7 else 5 if m > 0.5 else 0
    score = float(min(100, max(0, 50 + roas_points + journey_points + model_points)))
    return spark.createDataFrame(
        [(r, mean_journey_length, m, roas_points, journey_points, model_points, score)],
        HEALTH_SCHEMA)
